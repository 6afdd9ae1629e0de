"""Alert-table queries against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from vigilant.plans import alert_jobs as J

PAGE = ["position", "id", "sensor_id", "temperature", "z_score", "severity", "time"]


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.mark.parametrize("job,sql", [
    (J.api_recent_alerts, J.API_RECENT_ALERTS_SQL),
    (J.api_sensor_alerts, J.API_SENSOR_ALERTS_SQL),
    (J.api_recent_alerts_filtered, J.API_RECENT_ALERTS_FILTERED_SQL),
])
def test_pages(spark, sf01, con, job, sql):
    assert_same(job(spark, sf01), con, sql, PAGE)


def test_counts(spark, sf01, con):
    assert_same(J.api_severity_stats(spark, sf01), con, J.API_SEVERITY_STATS_SQL,
                ["severity", "alert_count"])
    assert_same(J.severity_counts_by_sensor(spark, sf01), con, J.SEVERITY_COUNTS_BY_SENSOR_SQL,
                ["sensor_id", "severity", "alert_count"])
    assert_same(J.alert_volume_by_hour(spark, sf01), con, J.ALERT_VOLUME_BY_HOUR_SQL,
                ["hour_start", "severity", "alert_count"])


def test_dashboard(spark, sf01, con):
    assert_same(J.dashboard_figures(spark, sf01), con, J.DASHBOARD_FIGURES_SQL,
                ["shown", "has_critical", "last_alert_time", "critical_total"])


def test_notification_texts_statement(spark, sf01, con):
    assert_same(J.notification_texts(spark, sf01), con, J.NOTIFICATION_TEXTS_SQL, ["id", "message"])
