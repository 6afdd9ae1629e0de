"""Scoring jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from vigilant.operators import scoring
from vigilant.plans import scoring_jobs as J


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


def test_window_stats(spark, sf01, con):
    df = J.window_stats(spark, sf01)
    assert_same(df, con, J.WINDOW_STATS_SQL,
                ["sensor_id", "window_start", "window_end", "mean_temp", "stddev_temp"])


def test_score_readings(spark, sf01, con):
    df = J.score_readings(spark, sf01)
    assert_same(df, con, J.SCORE_READINGS_SQL,
                ["reading_id", "window_start", "sensor_id", "severity", "z_score", "mean_temp"],
                digits=5)


@pytest.mark.parametrize("job,sql", [
    (J.hourly_window_stats, J.HOURLY_WINDOW_STATS_SQL),
    (J.score_readings_half_open, J.SCORE_READINGS_HALF_OPEN_SQL),
    (J.score_readings_hourly, J.SCORE_READINGS_HOURLY_SQL),
    (J.sensor_mean_series, J.SENSOR_MEAN_SERIES_SQL),
])
def test_more_scoring_jobs(spark, sf01, con, job, sql):
    df = job(spark, sf01)
    cols = [c for c in df.columns if c not in ("temperature",)]
    assert_same(df, con, sql, cols, digits=5)


def test_alert_candidates(spark, sf01, con):
    df = J.alert_candidates(spark, sf01)
    assert_same(df, con, J.ALERT_CANDIDATES_SQL, ["reading_id", "window_start", "severity"])


def test_severity_breakdown(spark, sf01, con):
    assert_same(J.severity_breakdown(spark, sf01), con, J.SEVERITY_BREAKDOWN_SQL,
                ["severity", "scored_count"])


def test_zscore_anomalies(spark, sf01, con):
    assert_same(J.zscore_anomalies(spark, sf01), con, J.ZSCORE_ANOMALIES_SQL,
                ["reading_id", "window_start", "z_score"], digits=5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stuck_sensor_windows(spark, folder):
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = J.stuck_sensor_windows(spark, tables)
    assert_same(df, duck(tables), J.STUCK_SENSOR_WINDOWS_SQL, df.columns)


def test_single_pass_equals_join(spark, sf01):
    from vigilant.sources.tables import read_readings
    readings = read_readings(spark, sf01, ["reading_id", "sensor_id", "time", "temperature"])
    for closed in (True, False):
        a = scoring.score_readings(readings, closed_end=closed).collect()
        b = scoring.score_readings(readings, closed_end=closed, single_pass=True).collect()
        key = lambda r: (r.reading_id, r.window_start, r.severity, round(r.z_score, 6) if r.z_score == r.z_score and r.z_score is not None else str(r.z_score))
        assert sorted(map(key, a), key=str) == sorted(map(key, b), key=str)


def test_busy_hour_is_joined_in_slices(spark):
    rows = spark.range(2400).selectExpr("id reading_id", "'hot' sensor_id", "timestamp_seconds(1717200000 + id) time",
                                        "cast(id % 7 as double) temperature")
    stats = scoring.window_stats(rows, "1 hour")
    joined = scoring.attach_window_stats(rows, stats, "1 hour")
    assert joined.count() == 2400 and joined.columns == [
        "sensor_id", "window_start", "reading_id", "time", "temperature", "mean_temp", "stddev_temp"]
    assert "_slice" in joined._jdf.queryExecution().executedPlan().toString()
