"""Maintenance of the stored readings: replayed copies and late arrivals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilant.functions.timecols import window_start
from vigilant.operators.ordered import with_prior_max

READING_COLUMNS = ["reading_id", "time", "sensor_id", "temperature", "humidity", "arrived_at"]


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """reading_ids stored in more than one row, with their number of copies."""
    return (readings.groupBy("reading_id").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One row per reading_id.  Copies are whole-row equal, so any one will do;
    the partial aggregate drops copies before the shuffle."""
    return readings.dropDuplicates(["reading_id"])


def late_readings(readings: DataFrame, delay_seconds: int = 60,
                  partitions: int | None = None) -> DataFrame:
    """Readings more than ``delay_seconds`` behind the latest time that arrived before them.

    Arrival order is (arrived_at, reading_id) over all sensors, the way one
    global watermark sees the stream.  Copies of a reading are not earlier
    than each other; each late reading_id is reported once.
    """
    base = readings.select("reading_id", "sensor_id", "time", "arrived_at")
    scanned = with_prior_max(base, "arrived_at", "reading_id", "time", "prior_max_time", partitions)
    lag_us = F.unix_micros(F.col("prior_max_time")) - F.unix_micros(F.col("time"))
    return (scanned.filter(F.col("is_first_copy") & F.col("time").isNotNull()
                           & (lag_us > F.lit(int(delay_seconds) * 1_000_000)))
            .select("reading_id", "sensor_id", "time", "arrived_at", "prior_max_time",
                    F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lag_seconds")))


def sensor_quality(readings: DataFrame, late: DataFrame) -> DataFrame:
    """Per-sensor data-quality figures of the readings store.

    Counts stored rows, distinct readings and the extra copies replays left,
    readings without time or temperature, NaN temperatures, late arrivals
    (``late`` holds one row per late reading_id) and the time span.  Copies
    are first folded per (sensor_id, reading_id), both steps being partial
    aggregates, so the busiest sensor never gathers in one task.
    """
    per_reading = (readings.groupBy("sensor_id", "reading_id")
                   .agg(F.count(F.lit(1)).alias("_copies"), F.first("time").alias("_time"),
                        F.first("temperature").alias("_temp")))
    flagged = per_reading.join(late.select("reading_id", F.lit(True).alias("_late")),
                               "reading_id", "left")
    return flagged.groupBy("sensor_id").agg(
        F.sum("_copies").alias("readings"),
        F.count(F.lit(1)).alias("distinct_readings"),
        F.sum(F.col("_copies") - 1).alias("replayed_copies"),
        F.count_if(F.col("_time").isNull()).alias("null_time"),
        F.count_if(F.col("_temp").isNull()).alias("null_temperature"),
        F.count_if(F.isnan(F.col("_temp"))).alias("nan_temperature"),
        F.count_if(F.coalesce(F.col("_late"), F.lit(False))).alias("late_readings"),
        F.min("_time").alias("first_time"), F.max("_time").alias("last_time"))


def reading_gaps(readings: DataFrame, min_gap_seconds: int = 300) -> DataFrame:
    """Silences longer than ``min_gap_seconds`` between consecutive readings of a sensor.

    Inside one bucket of ``min_gap_seconds`` no two consecutive readings can
    be that far apart, so every such gap runs from the last reading of a
    non-empty bucket to the first reading of the sensor's next non-empty
    bucket.  Readings are first reduced to per-(sensor, bucket) first and
    last times (a partial aggregate); the ordered step then runs over a
    sensor's buckets, whose number is set by the time span and not by how
    many readings a busy sensor sends.
    """
    size_us = int(min_gap_seconds) * 1_000_000
    us = F.unix_micros(F.col("time"))
    buckets = (readings.filter(F.col("time").isNotNull() & F.col("sensor_id").isNotNull())
               .groupBy("sensor_id", F.floor(us / F.lit(size_us)).alias("_bucket"))
               .agg(F.min(us).alias("_first"), F.max(us).alias("_last")))
    w = Window.partitionBy("sensor_id").orderBy("_bucket")
    paired = buckets.withColumn("_next_first", F.lead("_first").over(w))
    gap_us = F.col("_next_first") - F.col("_last")
    return (paired.filter(gap_us > F.lit(size_us))
            .select("sensor_id", F.timestamp_micros(F.col("_last")).alias("gap_start"),
                    F.timestamp_micros(F.col("_next_first")).alias("gap_end"),
                    (gap_us / F.lit(1_000_000)).cast("long").alias("gap_seconds")))


def hourly_health(readings: DataFrame, late: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per sensor and UTC hour: distinct readings and the shares of them that came
    ``late``, hold a NaN temperature or raised one of the ``alerts``.

    The three inputs are stacked and folded by reading_id, so copies and readings
    with several alerts count once and no join is needed.
    """
    marks = {"late": late, "nan": readings, "alert": alerts}
    stacked = None
    for mark, rows in marks.items():
        holds = {name: F.lit(name == mark) for name in marks} | (
            {"nan": F.coalesce(F.isnan("temperature"), F.lit(False))} if mark == "nan" else {})
        part = rows.select("reading_id", "sensor_id", "time", *[flag.alias(name) for name, flag in holds.items()])
        stacked = part if stacked is None else stacked.unionByName(part)
    each = stacked.filter("sensor_id is not null and time is not null").groupBy("reading_id").agg(
        F.first("sensor_id").alias("sensor_id"), F.first("time").alias("time"),
        *[F.bool_or(name).alias(name) for name in marks])
    return (each.groupBy("sensor_id", window_start(F.col("time"), 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 *[(F.count_if(name) / F.count(F.lit(1))).alias(f"{name}_share") for name in marks]))


def health_page(health: DataFrame, after: tuple[str, datetime] | None = None, limit: int = 100) -> DataFrame:
    """The next rows after a sensor and hour, in that order.  On a table written in
    this order the filter skips all files and row groups before the page."""
    if after is not None:
        sensor_id, hour_start = after
        health = health.filter((F.col("sensor_id") >= sensor_id) & (
            (F.col("sensor_id") > sensor_id) | (F.col("hour_start") > hour_start)))
    return health.orderBy("sensor_id", "hour_start").limit(limit)
