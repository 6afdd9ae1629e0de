"""Intermediate tables in the folder that the whole cluster shares.

A kept table is written once as Parquet below the session's checkpoint folder
and read back, so later steps neither repeat the work nor depend on the
executors that did it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.  Only a local session
    without that setting falls back to a temporary folder of its own."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="vigilant-shared-")
        context.setCheckpointDir(folder)
    return folder


#: A kept table of up to this many bytes on disk may be sent to every executor.
SMALL_BYTES = 8 << 20
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class KeptTables:
    """Tables kept during one run of an operator."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_folder(spark).rstrip('/')}/kept-{uuid.uuid4().hex}"
        self._kept: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` written and read back.  What it shuffled is deleted at once,
        since no later step can use it."""
        path = f"{self.folder}/{len(self._kept)}"
        before = self.spark.conf.get(_CLEAN_UP)
        self.spark.conf.set(_CLEAN_UP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_CLEAN_UP, before)
        self._kept.append(self.spark.read.schema(df.schema).parquet(path))
        return self._kept[-1]

    def _path(self, table: DataFrame):
        """The table's folder, with its file system."""
        number = next(i for i, kept in enumerate(self._kept) if kept is table)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{number}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def joinable(self, df: DataFrame) -> DataFrame:
        """``df`` kept, and marked for a broadcast join if it proves to be small;
        a larger one is joined by a shuffle."""
        table = self.keep(df)
        path, files = self._path(table)
        small = files.getContentSummary(path).getLength() <= SMALL_BYTES
        return F.broadcast(table) if small else table

    def keep_last(self, df: DataFrame) -> DataFrame:
        """``df`` kept as the run's result; all other tables of the run are deleted."""
        before = list(self._kept)
        result = self.keep(df)
        self.release(*before)
        return result

    def release(self, *tables: DataFrame) -> None:
        """Delete tables of this run that no later step reads."""
        for table in tables:
            path, files = self._path(table)
            files.delete(path, True)
