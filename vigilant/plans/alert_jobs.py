"""Batch jobs over the stored alerts table: API endpoints, dashboard, texts.

``store`` names a folder that alerts are delivered to; its alerts are part of
the table then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilant.operators import alert_queries as Q
from vigilant.sources.alert_store import read_stored_alerts

# Endpoint defaults: page size of the API, the dashboard's page, the sensor
# and severity of the filtered examples.
API_PAGE = 50
DASHBOARD_PAGE = 20
EXAMPLE_SENSOR = "sensor_7"


def api_recent_alerts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Newest 50 stored alerts, unfiltered, as the alerts endpoint returns them."""
    return Q.recent_alerts(read_stored_alerts(spark, tables_dir, store), limit=API_PAGE)


def api_sensor_alerts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Newest 50 alerts of sensor_7, as the per-sensor endpoint returns them."""
    return Q.sensor_alerts(read_stored_alerts(spark, tables_dir, store), EXAMPLE_SENSOR, limit=API_PAGE)


def api_recent_alerts_filtered(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Newest 100 CRITICAL alerts of sensor_7, both endpoint filters set."""
    return Q.recent_alerts(read_stored_alerts(spark, tables_dir, store), "CRITICAL", EXAMPLE_SENSOR, 100)


def api_severity_stats(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stored alerts per severity, as the stats endpoint counts them."""
    return Q.severity_counts(read_stored_alerts(spark, tables_dir, store, ["severity"]))


def severity_counts_by_sensor(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stored alerts per (sensor, severity), behind the dashboard's sensor filter."""
    return Q.severity_counts_by_sensor(read_stored_alerts(spark, tables_dir, store, ["sensor_id", "severity"]))


def alert_volume_by_hour(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stored alerts per UTC hour and severity."""
    return Q.alert_volume_by_hour(read_stored_alerts(spark, tables_dir, store, ["severity", "time"]))


def dashboard_figures(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Rows shown, critical shown, last alert time and critical total."""
    return Q.alert_summary(read_stored_alerts(spark, tables_dir, store), limit=DASHBOARD_PAGE)


def notification_texts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The notification text of every stored alert."""
    alerts = read_stored_alerts(spark, tables_dir, store)
    return Q.format_notifications(alerts).select("id", "message")


_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "time" DESC NULLS FIRST, id DESC) AS INTEGER) AS position,
       id, sensor_id, temperature, z_score, severity,
       strftime(timezone('UTC', "time"), '%Y-%m-%d %H:%M:%S') AS "time"
FROM (SELECT * FROM sensor_alerts {where} ORDER BY "time" DESC NULLS FIRST, id DESC LIMIT {limit})
"""

API_RECENT_ALERTS_SQL = _PAGE_SQL.format(where="", limit=API_PAGE)
API_SENSOR_ALERTS_SQL = _PAGE_SQL.format(where="WHERE sensor_id = 'sensor_7'", limit=API_PAGE)
API_RECENT_ALERTS_FILTERED_SQL = _PAGE_SQL.format(
    where="WHERE severity = 'CRITICAL' AND sensor_id = 'sensor_7'", limit=100)

API_SEVERITY_STATS_SQL = "SELECT severity, count(*) AS alert_count FROM sensor_alerts GROUP BY 1"

SEVERITY_COUNTS_BY_SENSOR_SQL = """
SELECT sensor_id, severity, count(*) AS alert_count FROM sensor_alerts GROUP BY 1, 2
"""

ALERT_VOLUME_BY_HOUR_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "time"))) AS hour_start, severity,
       count(*) AS alert_count
FROM sensor_alerts WHERE "time" IS NOT NULL GROUP BY 1, 2
"""

DASHBOARD_FIGURES_SQL = """
WITH page AS (SELECT * FROM sensor_alerts ORDER BY "time" DESC NULLS FIRST, id DESC LIMIT 20)
SELECT (SELECT count(*) FROM page) AS shown,
       (SELECT coalesce(bool_or(severity = 'CRITICAL'), false) FROM page) AS has_critical,
       (SELECT max("time") FROM page) AS last_alert_time,
       (SELECT count(*) FROM sensor_alerts WHERE severity = 'CRITICAL') AS critical_total
"""

NOTIFICATION_TEXTS_SQL = """
SELECT id,
       chr(10) || '🚨 ALERT [' || severity || ']' || chr(10) || chr(10)
       || 'Sensor: ' || sensor_id || chr(10)
       || 'Temperature: ' || CAST(temperature AS VARCHAR) || chr(10)
       || 'Z-score: ' || CAST(round(z_score, 2) AS VARCHAR) || chr(10) AS message
FROM sensor_alerts
"""
