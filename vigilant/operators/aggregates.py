"""Repair of streamed window statistics after late readings.

The stream writes each window once, when it closes, and leaves late readings out.
A repair recomputes the windows that late readings belong to, and only those, and
puts them beside the streamed ones.  Readers take a window's latest repair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilant.functions.timecols import duration_seconds, shift_seconds, window_start
from vigilant.operators.scoring import window_stats
from vigilant.sources.sinks import append_batch, path_exists

KEYS = ["sensor_id", "window_start"]
STATS = ["mean_temp", "stddev_temp"]


def read_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """The window statistics in a folder, repaired windows in their latest form."""
    streamed = spark.read.parquet(f"{folder}/streamed").select(*KEYS, "window_end", *STATS)
    if not path_exists(spark, f"{folder}/repaired"):
        return streamed
    latest = (spark.read.parquet(f"{folder}/repaired").groupBy(*KEYS)
              .agg(F.max_by(F.struct("window_end", *STATS), "batch").alias("latest")).select(*KEYS, "latest.*"))
    return streamed.join(latest, KEYS, "left_anti").unionByName(latest)


def repaired_windows(aggregates: DataFrame, readings: DataFrame, late: DataFrame, size="30 seconds") -> DataFrame:
    """Every window with late readings: their number, its statistics in
    ``aggregates`` (null if it is missing there) and those over all ``readings``.

    ``late`` has one row per late reading; those without a sensor are left out.
    """
    seconds = duration_seconds(size)
    windows = late.filter("sensor_id is not null").groupBy(
        "sensor_id", window_start(F.col("time"), seconds).alias("window_start")).agg(F.count("*").alias("late_count"))
    touched = readings.withColumn("window_start", window_start(F.col("time"), seconds)).join(
        windows, KEYS, "left_semi").drop("window_start")
    old = aggregates.select(*KEYS, *[F.col(name).alias(f"old_{name}") for name in STATS])
    return (windows.join(old, KEYS, "left").join(window_stats(touched, size).drop("window_end"), KEYS, "left")
            .withColumn("window_end", shift_seconds(F.col("window_start"), seconds))
            .select(*KEYS, "window_end", "late_count", *[f"old_{name}" for name in STATS], *STATS))


def repair_aggregates(readings: DataFrame, late: DataFrame, folder: str, repair: int, size="30 seconds") -> DataFrame:
    """Repair the table in ``folder`` and report the windows.  ``repair`` numbers
    the repairs in order; one that is done already is only reported again."""
    spark = readings.sparkSession
    if not path_exists(spark, f"{folder}/repaired/batch={repair}"):
        append_batch(repaired_windows(read_aggregates(spark, folder), readings, late, size),
                     f"{folder}/repaired", repair)
    return spark.read.parquet(f"{folder}/repaired/batch={repair}")
