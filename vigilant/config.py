"""Session and storage settings shared by jobs and tests."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "vigilant",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    UTC session time, AQE with skew-join handling, Arrow for pandas UDFs and no
    web UI.  On a cluster pass the cluster's master and a shuffle width sized
    to the data (about 128 MB of shuffle output per partition).
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs put written tables, model files and stream checkpoints below it so
    that every executor sees them and lost executors can be replaced.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def input_fingerprint(spark: SparkSession, source: str) -> str:
    """Digest of a folder's file listing (path, size, modification time).

    Changes whenever the input files change, without reading them.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(source)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    digest = hashlib.sha1(os.path.abspath(source).encode("utf-8"))
    if fs.exists(root):
        files = fs.listFiles(root, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode("utf-8"))
    return digest.hexdigest()[:16]


#: Raised whenever a job's stored output changes its form or meaning.
OUTPUT_VERSION = 2


def job_dir(spark: SparkSession, job: str, source: str, **settings) -> str:
    """A stable folder for one job's outputs on one version of an input folder.

    The same job with the same ``settings`` on the same input files always
    lands in the same place, so a rerun finds its committed output instead of
    adding to it; changed input files or settings get a new folder.
    """
    made_with = hashlib.sha1(repr((OUTPUT_VERSION, sorted(settings.items()))).encode("utf-8")).hexdigest()[:8]
    return f"{checkpoint_root(spark)}/vigilant/{job}/{input_fingerprint(spark, source)}-{made_with}"
