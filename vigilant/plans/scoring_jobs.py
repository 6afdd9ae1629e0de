"""Batch jobs over the stored readings: window statistics, scores, anomalies.

Each job reads ``sensor_readings`` from ``tables_dir`` with only the columns
it needs; the SQL constants beside the jobs state the same results for
DuckDB over the same tables and serve as test oracles.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilant.functions.timecols import window_start as window_start_of
from vigilant.operators import scoring
from vigilant.sources.tables import read_readings

SCORING_COLUMNS = ["reading_id", "sensor_id", "time", "temperature"]


def _scoring_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_readings(spark, tables_dir, SCORING_COLUMNS)


def window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor 30 s tumbling-window mean and sample stddev of temperature."""
    return scoring.window_stats(_scoring_input(spark, tables_dir), "30 seconds")


def hourly_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same statistics over one-hour windows, for longer baselines."""
    return scoring.window_stats(_scoring_input(spark, tables_dir), "1 hour")


def score_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading scored against each 30 s window whose closed range holds it."""
    return scoring.score_readings(_scoring_input(spark, tables_dir), "30 seconds", closed_end=True)


def score_readings_half_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading scored once, against its own [start, end) window."""
    return scoring.score_readings(_scoring_input(spark, tables_dir), "30 seconds", closed_end=False)


def score_readings_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed-end scoring against one-hour windows, for sparse sensors."""
    return scoring.score_readings(_scoring_input(spark, tables_dir), "1 hour", closed_end=True)


def alert_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The non-NORMAL scored readings the scoring job would publish."""
    return scoring.alert_candidates(score_readings(spark, tables_dir))


def severity_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many scored readings fall into each severity."""
    return scoring.severity_breakdown(score_readings(spark, tables_dir))


def zscore_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored readings with absolute z above 2, the project's anomalies table."""
    return scoring.zscore_anomalies(score_readings(spark, tables_dir), 2.0)


STUCK_MIN_READINGS = 5


def stuck_sensor_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30 s windows in which a sensor sent at least five readings, all with one temperature."""
    return scoring.constant_windows(_scoring_input(spark, tables_dir), "30 seconds",
                                    STUCK_MIN_READINGS)


# Chart defaults: the busiest sensor over one morning.
SERIES_SENSOR = "sensor_7"
SERIES_START = datetime(2025, 6, 1, 6, 0, 0, tzinfo=timezone.utc)
SERIES_END = datetime(2025, 6, 1, 12, 0, 0, tzinfo=timezone.utc)


def sensor_mean_series(spark: SparkSession, tables_dir: str, sensor_id: str = SERIES_SENSOR,
                       start: datetime = SERIES_START, end: datetime = SERIES_END,
                       size: int = 30) -> DataFrame:
    """Mean temperature per 30 s window of one sensor over [start, end).

    Only readings whose window can start in the range are read: the sensor
    and time predicates reach the Parquet scan, so the job touches the row
    groups of one sensor-morning instead of the whole table.
    """
    lo = F.lit(start)
    hi = F.lit(end)
    # window_start >= start  <=>  time >= start rounded up to a window start
    first = window_start_of(F.timestamp_micros(F.unix_micros(lo) + F.lit(size * 1_000_000 - 1)), size)
    last = window_start_of(F.timestamp_micros(F.unix_micros(hi) + F.lit(size * 1_000_000 - 1)), size)
    readings = (_scoring_input(spark, tables_dir)
                .filter((F.col("sensor_id") == F.lit(sensor_id))
                        & (F.col("time") >= first) & (F.col("time") < last)))
    stats = scoring.window_stats(readings, size)
    return scoring.sensor_series(stats, sensor_id, start, end)


def window_stats_sql(size_seconds: int) -> str:
    """DuckDB statement of ``window_stats`` for windows of ``size_seconds``."""
    return f"""
WITH r AS (
  SELECT sensor_id, temperature,
         to_timestamp(floor(epoch_us("time") / {size_seconds * 1_000_000}) * {size_seconds}) AS window_start
  FROM sensor_readings WHERE "time" IS NOT NULL AND sensor_id IS NOT NULL)
SELECT sensor_id, window_start, window_start + INTERVAL {size_seconds} SECOND AS window_end,
       CASE WHEN min(temperature) = max(temperature) AND NOT isnan(max(temperature))
            THEN min(temperature) ELSE avg(temperature) END AS mean_temp,
       CASE WHEN count(temperature) >= 2 AND min(temperature) = max(temperature)
                 AND NOT isnan(max(temperature)) THEN 0.0
            ELSE stddev_samp(temperature) END AS stddev_temp
FROM r GROUP BY sensor_id, window_start
"""


def score_readings_sql(size_seconds: int, closed_end: bool) -> str:
    """DuckDB statement of ``score_readings`` as an interval join, closed or half-open."""
    end_test = 'r."time" <= s.window_end' if closed_end else 'r."time" < s.window_end'
    return f"""
WITH r AS (
  SELECT reading_id, sensor_id, "time", temperature FROM sensor_readings
  WHERE "time" IS NOT NULL AND sensor_id IS NOT NULL),
s AS ({window_stats_sql(size_seconds)}),
j AS (
  SELECT r.reading_id, r.sensor_id, r."time", r.temperature, s.window_start, s.mean_temp, s.stddev_temp
  FROM r JOIN s ON r.sensor_id = s.sensor_id
   AND s.window_start <= r."time" AND {end_test}),
z AS (
  SELECT *, CASE WHEN stddev_temp IS NULL OR stddev_temp = 0 THEN 0.0
                 ELSE (temperature - mean_temp) / stddev_temp END AS z_score FROM j)
SELECT *, CASE WHEN isnan(z_score) OR abs(z_score) > 1.5 THEN 'CRITICAL'
               WHEN abs(z_score) > 1.2 THEN 'HIGH' WHEN abs(z_score) > 0.8 THEN 'MEDIUM'
               WHEN abs(z_score) > 0.5 THEN 'LOW' ELSE 'NORMAL' END AS severity
FROM z
"""


WINDOW_STATS_SQL = window_stats_sql(30)
HOURLY_WINDOW_STATS_SQL = window_stats_sql(3600)
SCORE_READINGS_SQL = score_readings_sql(30, closed_end=True)
SCORE_READINGS_HALF_OPEN_SQL = score_readings_sql(30, closed_end=False)
SCORE_READINGS_HOURLY_SQL = score_readings_sql(3600, closed_end=True)

SENSOR_MEAN_SERIES_SQL = """
SELECT sensor_id, window_start, mean_temp FROM (""" + WINDOW_STATS_SQL + """)
WHERE sensor_id = 'sensor_7'
  AND window_start >= TIMESTAMPTZ '2025-06-01 06:00:00+00'
  AND window_start < TIMESTAMPTZ '2025-06-01 12:00:00+00'
"""

ALERT_CANDIDATES_SQL = "SELECT * FROM (" + SCORE_READINGS_SQL + ") WHERE severity <> 'NORMAL'"

SEVERITY_BREAKDOWN_SQL = ("SELECT severity, count(*) AS scored_count FROM ("
                          + SCORE_READINGS_SQL + ") GROUP BY severity")

ZSCORE_ANOMALIES_SQL = ("SELECT * FROM (" + SCORE_READINGS_SQL
                        + ") WHERE isnan(z_score) OR abs(z_score) > 2.0")

STUCK_SENSOR_WINDOWS_SQL = """
SELECT sensor_id, to_timestamp(floor(epoch_us("time") / 30000000) * 30) AS window_start,
       count(temperature) AS readings, min(temperature) AS temperature
FROM sensor_readings WHERE "time" IS NOT NULL AND sensor_id IS NOT NULL
GROUP BY 1, 2
HAVING count(temperature) >= 5 AND min(temperature) = max(temperature) AND NOT isnan(max(temperature))
"""
