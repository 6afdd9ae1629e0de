"""Sinks that can be retried without duplicating rows and without deleting anything.

A written folder counts once Spark's ``_SUCCESS`` marker is in it.  Writing
to a committed folder again is a no-op that returns what is there, so a
rerun on the same input adds nothing.  Rows are written to a hidden folder of
their own and renamed when complete: a write that failed leaves nothing that
readers or the next run would see.  A folder that exists without the marker is
not one of these; it is left alone and reported.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as Parquet at ``path`` unless a committed copy is there.

    Returns True when it wrote.  Raises FileExistsError for a folder without
    the marker rather than deleting it.
    """
    spark = df.sparkSession
    if committed(spark, path):
        return False
    if path_exists(spark, path):
        raise FileExistsError(f"{path} exists without a _SUCCESS marker; inspect or remove it")
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    target, fs = _fs(spark, path)
    hidden = f"{target.getParent().toString()}/.writing-{uuid.uuid4().hex}"
    writer.parquet(hidden)
    if not fs.rename(_fs(spark, hidden)[0], target):
        raise OSError(f"could not rename {hidden} to {path}")
    return True


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once at ``path`` and return the table found there."""
    write_once(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def append_batch(df: DataFrame, path: str, batch_id: int | str) -> bool:
    """Append one batch as its own ``batch=<id>`` folder under ``path``.

    A batch that was already appended is not written again, which makes the
    append idempotent.  Returns True when it wrote.
    """
    return write_once(df, f"{path}/batch={batch_id}")


def any_committed(spark: SparkSession, path: str) -> bool:
    """Whether a table of batches holds at least one committed batch."""
    if not path_exists(spark, path):
        return False
    p, fs = _fs(spark, path)
    return any(committed(spark, status.getPath().toString()) for status in fs.listStatus(p))
