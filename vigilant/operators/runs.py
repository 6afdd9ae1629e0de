"""Stretches of consecutive rows per sensor: alert incidents and stuck readings.

A stretch may last for days and a busy sensor may send a large share of all rows,
so no window covers all rows of a sensor.  Time is cut into slices.  Each (sensor,
slice) finds its own stretches and keeps one summary row of each; only then are
stretches joined across the slices' borders, over the summaries alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilant.functions.severity import severity_rank

#: A slice holds at most a few hundred rows of a sensor that reports every second or two.
SLICE_SECONDS = 600
SEVERITIES = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]


def _slice(time: str) -> Column:
    return F.floor(F.unix_micros(F.col(time)) / F.lit(SLICE_SECONDS * 1_000_000))


def _numbered(rows: DataFrame, keys: list[str], order: list[str], starts: Column, name: str) -> DataFrame:
    """``rows`` with the number of the stretch that each lies in, counted per key.
    ``starts`` tells whether a row begins one."""
    along = Window.partitionBy(*keys).orderBy(*order)
    begun = rows.withColumn("_starts", F.coalesce(starts, F.lit(True)).cast("int"))
    return begun.withColumn(name, F.sum("_starts").over(along.rowsBetween(Window.unboundedPreceding, 0))).drop("_starts")


def alert_incidents(alerts: DataFrame, sent: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Alerts of a sensor that follow each other within ``gap_seconds``, one row per incident.

    ``sent`` are those of the ``alerts`` that a throttle has sent.  Alerts equal in
    all five values count once.  A slice has few incidents however many alerts it
    holds, so joining them per sensor covers little.
    """
    values = ["sensor_id", "temperature", "z_score", "severity", "time"]
    distinct = (alerts.select(*values, F.lit(0).alias("sent")).union(sent.select(*values, F.lit(1)))
                .groupBy(*values).agg(F.sum("sent").alias("sent")))
    staged = distinct.select(
        "sensor_id", "sent", severity_rank(F.col("severity")).alias("rank"), F.abs("z_score").alias("peak"),
        F.lit(1).alias("alerts"), F.col("time").alias("started_at"), F.col("time").alias("ended_at"),
        _slice("time").alias("slice"))

    def joined(rows: DataFrame, keys: list[str]) -> DataFrame:
        before = F.lag("ended_at").over(Window.partitionBy(*keys).orderBy("started_at"))
        gap = F.unix_micros("started_at") - F.unix_micros(before)
        return _numbered(rows.withColumn("_gap", gap), keys, ["started_at"],
                         F.col("_gap") > gap_seconds * 1_000_000, "stretch").groupBy(*keys, "stretch").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
            F.sum("alerts").alias("alerts"), F.max("rank").alias("rank"), F.max("peak").alias("peak"),
            F.sum("sent").alias("sent")).drop("stretch")

    incidents = joined(joined(staged, ["sensor_id", "slice"]).drop("slice"), ["sensor_id"])
    return incidents.select(
        "sensor_id", "started_at", "ended_at", "alerts",
        F.element_at(F.array(*map(F.lit, SEVERITIES)), F.col("rank")).alias("worst_severity"),
        F.col("peak").alias("peak_abs_z"), "sent")


def stuck_runs(readings: DataFrame) -> DataFrame:
    """Two or more consecutive readings of a sensor with the same temperature, one
    row per longest run.

    Readings without time, sensor or a number as temperature don't count, and
    neither do copies of a reading.  Only a slice's first and last run can go on
    in another slice.
    """
    usable = readings.filter(
        "time is not null and sensor_id is not null and temperature is not null and not isnan(temperature)")
    rows = usable.select("reading_id", "sensor_id", "time", "temperature").dropDuplicates(["reading_id"]).withColumn(
        "slice", _slice("time"))
    keys, order = ["sensor_id", "slice"], ["time", "reading_id"]
    before = F.lag("temperature").over(Window.partitionBy(*keys).orderBy(*order))
    first = F.min(F.struct("time", "reading_id"))
    runs = _numbered(rows.withColumn("_before", before), keys, order, F.col("_before") != F.col("temperature"),
                     "run").groupBy(*keys, "run").agg(
        first.alias("first"), F.max("time").alias("ended_at"), F.min("temperature").alias("temperature"),
        F.count("*").alias("readings"))
    last = F.max("run").over(Window.partitionBy(*keys))
    marked = runs.withColumn("at_border", (F.col("run") == 1) | (F.col("run") == last))

    by_sensor = Window.partitionBy("sensor_id").orderBy("slice", "run")
    border = marked.filter("at_border")
    goes_on = (F.col("_slice") != F.col("slice")) & (F.col("_temperature") == F.col("temperature"))
    across = _numbered(
        border.withColumn("_slice", F.lag("slice").over(by_sensor))
        .withColumn("_temperature", F.lag("temperature").over(by_sensor)),
        ["sensor_id"], ["slice", "run"], ~goes_on, "stretch").groupBy("sensor_id", "stretch").agg(
        F.min("first").alias("first"), F.max("ended_at").alias("ended_at"),
        F.min("temperature").alias("temperature"), F.sum("readings").alias("readings"))
    columns = ["sensor_id", "first", "ended_at", "temperature", "readings"]
    return marked.filter("not at_border").select(*columns).union(across.select(*columns)).filter("readings > 1").select(
        "sensor_id", F.col("first.reading_id").alias("first_reading_id"), "temperature", "readings",
        F.col("first.time").alias("started_at"), "ended_at")
