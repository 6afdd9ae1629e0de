"""Batch jobs that maintain the stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilant.config import job_dir
from vigilant.operators import readings as R
from vigilant.operators import scoring
from vigilant.operators.aggregates import repair_aggregates
from vigilant.operators.runs import stuck_runs
from vigilant.plans import scoring_jobs
from vigilant.plans.scoring_jobs import ALERT_CANDIDATES_SQL, SCORE_READINGS_SQL
from vigilant.sources.sinks import write_table
from vigilant.sources.tables import read_readings

LATE_DELAY_S = 60


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings stored more than once by replayed micro-batches."""
    return R.duplicate_readings(read_readings(spark, tables_dir, ["reading_id"]))


def dedup_reading_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the readings store with each reading once; returns the written table.

    The table is written once per version of the input: running the job
    again on the same input finds the committed table and returns it.
    """
    target = out_dir or job_dir(spark, "readings_dedup", tables_dir)
    deduped = R.dedup_readings(read_readings(spark, tables_dir)).select(*R.READING_COLUMNS)
    return write_table(deduped, target)


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings that arrived too late for the 60 s watermark."""
    return R.late_readings(read_readings(spark, tables_dir), LATE_DELAY_S)


def rescore_late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the late readings against statistics of all stored readings.

    Window statistics are aggregated over the whole table, but only the late
    rows (a semi-join on the late ids, copies kept) are joined to them, so
    the scoring join is as small as the backlog.
    """
    readings = read_readings(spark, tables_dir, ["reading_id", "sensor_id", "time", "temperature"])
    late_ids = late_readings(spark, tables_dir).select("reading_id")
    late_rows = readings.join(late_ids, "reading_id", "left_semi")
    return scoring.score_readings(late_rows, "30 seconds", closed_end=True, stats_from=readings)


def sensor_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor data quality of the readings store: rows, distinct readings,
    replayed copies, missing and NaN values, late arrivals and time span."""
    readings = read_readings(spark, tables_dir, ["reading_id", "sensor_id", "time", "temperature"])
    late = late_readings(spark, tables_dir).select("reading_id")
    return R.sensor_quality(readings, late)


def sensor_hourly_health(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings per sensor and hour with the shares that came late, are NaN or raised
    an alert; written once in that order, for ``readings.health_page`` to page through."""
    readings = read_readings(spark, tables_dir, ["reading_id", "sensor_id", "time", "temperature"])
    health = R.hourly_health(readings, late_readings(spark, tables_dir), scoring_jobs.alert_candidates(spark, tables_dir))
    return write_table(health.orderBy("sensor_id", "hour_start"), out_dir or job_dir(spark, "hourly_health", tables_dir))


# A device silent for more than five minutes is worth a look.
SILENCE_S = 300


def sensor_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps of more than five minutes between consecutive readings of a sensor."""
    readings = read_readings(spark, tables_dir, ["sensor_id", "time"])
    return R.reading_gaps(readings, SILENCE_S)


def repair_late_aggregates(spark: SparkSession, tables_dir: str, aggregates_dir: str, repair: int = 1) -> DataFrame:
    """Correct streamed window statistics by late readings; returns the windows
    that have some, with their statistics before and after."""
    columns = ["reading_id", "sensor_id", "time", "temperature"]
    late = late_readings(spark, tables_dir)
    return repair_aggregates(read_readings(spark, tables_dir, columns), late, aggregates_dir, repair)


def stuck_sensor_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of equal consecutive temperatures per sensor, the mark of a stuck device."""
    return stuck_runs(read_readings(spark, tables_dir, ["reading_id", "sensor_id", "time", "temperature"]))


STUCK_SENSOR_RUNS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, sensor_id, "time", temperature FROM sensor_readings
           WHERE "time" IS NOT NULL AND sensor_id IS NOT NULL AND NOT isnan(temperature)),
b AS (SELECT *, lag(temperature) OVER w IS DISTINCT FROM temperature AS starts FROM r
      WINDOW w AS (PARTITION BY sensor_id ORDER BY "time", reading_id)),
n AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY sensor_id ORDER BY "time", reading_id) AS run FROM b)
SELECT sensor_id, arg_min(reading_id, ("time", reading_id)) AS first_reading_id, min(temperature) AS temperature,
       count(*) AS readings, min("time") AS started_at, max("time") AS ended_at
FROM n GROUP BY sensor_id, run HAVING count(*) > 1
"""

DUPLICATE_READINGS_SQL = """
SELECT reading_id, count(*) AS copies FROM sensor_readings GROUP BY 1 HAVING count(*) > 1
"""

LATE_READINGS_SQL = """
WITH k AS (SELECT arrived_at, reading_id, max("time") AS gmax FROM sensor_readings GROUP BY 1, 2),
p AS (SELECT arrived_at, reading_id,
             max(gmax) OVER (ORDER BY arrived_at, reading_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM k),
d AS (SELECT DISTINCT reading_id, sensor_id, "time", arrived_at FROM sensor_readings)
SELECT d.reading_id, d.sensor_id, d."time", d.arrived_at, p.prior AS prior_max_time,
       CAST(floor((epoch_us(p.prior) - epoch_us(d."time")) / 1000000) AS BIGINT) AS lag_seconds
FROM d JOIN p USING (arrived_at, reading_id)
WHERE d."time" IS NOT NULL AND epoch_us(d."time") < epoch_us(p.prior) - 60000000
"""

SENSOR_QUALITY_REPORT_SQL = """
WITH late AS (""" + LATE_READINGS_SQL + """),
per_reading AS (
  SELECT sensor_id, reading_id, count(*) AS copies, any_value("time") AS t, any_value(temperature) AS temp
  FROM sensor_readings GROUP BY sensor_id, reading_id)
SELECT p.sensor_id, sum(copies) AS readings, count(*) AS distinct_readings,
       sum(copies - 1) AS replayed_copies, count(*) FILTER (WHERE t IS NULL) AS null_time,
       count(*) FILTER (WHERE temp IS NULL) AS null_temperature,
       count(*) FILTER (WHERE isnan(temp)) AS nan_temperature,
       count(*) FILTER (WHERE l.reading_id IS NOT NULL) AS late_readings,
       min(t) AS first_time, max(t) AS last_time
FROM per_reading p LEFT JOIN late l ON p.reading_id = l.reading_id
GROUP BY p.sensor_id
"""

SENSOR_SILENCES_SQL = """
WITH t AS (SELECT sensor_id, epoch_us("time") AS us FROM sensor_readings
           WHERE "time" IS NOT NULL AND sensor_id IS NOT NULL),
n AS (SELECT sensor_id, us, lead(us) OVER (PARTITION BY sensor_id ORDER BY us) AS next_us FROM t)
SELECT sensor_id, timezone('UTC', make_timestamp(us)) AS gap_start,
       timezone('UTC', make_timestamp(next_us)) AS gap_end,
       CAST((next_us - us) // 1000000 AS BIGINT) AS gap_seconds
FROM n WHERE next_us - us > 300000000
"""

RESCORE_LATE_READINGS_SQL = """
SELECT s.* FROM (""" + SCORE_READINGS_SQL + """) s
WHERE s.reading_id IN (SELECT reading_id FROM (""" + LATE_READINGS_SQL + """))
"""

DEDUP_READING_STORE_SQL = """
SELECT DISTINCT reading_id, "time", sensor_id, temperature, humidity, arrived_at FROM sensor_readings
"""

SENSOR_HOURLY_HEALTH_SQL = """
WITH late AS (""" + LATE_READINGS_SQL + """), alerts AS (""" + ALERT_CANDIDATES_SQL + """),
each_one AS (SELECT reading_id, any_value(sensor_id) AS sensor_id, any_value("time") AS "time",
                    coalesce(bool_or(isnan(temperature)), false) AS is_nan
             FROM sensor_readings WHERE sensor_id IS NOT NULL AND "time" IS NOT NULL GROUP BY 1)
SELECT sensor_id, timezone('UTC', date_trunc('hour', timezone('UTC', "time"))) AS hour_start,
       count(*) AS readings,
       avg(CAST(reading_id IN (SELECT reading_id FROM late) AS INTEGER)) AS late_share,
       avg(CAST(is_nan AS INTEGER)) AS nan_share,
       avg(CAST(reading_id IN (SELECT reading_id FROM alerts) AS INTEGER)) AS alert_share
FROM each_one GROUP BY 1, 2
"""
