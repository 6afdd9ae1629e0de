"""Reading maintenance jobs and the ordered-scan helpers."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same, duck
from vigilant.operators.readings import health_page
from vigilant.plans import reading_jobs as J
from vigilant.plans import scoring_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_duplicates(spark, tables):
    assert_same(J.duplicate_readings(spark, tables), duck(tables), J.DUPLICATE_READINGS_SQL,
                ["reading_id", "copies"])


def test_late_readings(spark, tables):
    assert_same(J.late_readings(spark, tables), duck(tables), J.LATE_READINGS_SQL,
                ["reading_id", "sensor_id", "time", "arrived_at", "prior_max_time", "lag_seconds"])


def test_sensor_quality_report(spark, tables):
    df = J.sensor_quality_report(spark, tables)
    assert_same(df, duck(tables), J.SENSOR_QUALITY_REPORT_SQL, df.columns)


def test_rescore_and_dedup_statements(spark, tables, tmp_path):
    con = duck(tables)
    rescored = J.rescore_late_readings(spark, tables)
    assert_same(rescored, con, J.RESCORE_LATE_READINGS_SQL,
                ["reading_id", "window_start", "severity", "z_score"], digits=5)
    deduped = J.dedup_reading_store(spark, tables, str(tmp_path / "dedup"))
    assert_same(deduped, con, J.DEDUP_READING_STORE_SQL, deduped.columns)


def test_sensor_silences(spark, tables):
    df = J.sensor_silences(spark, tables)
    assert df.count() > 0
    assert_same(df, duck(tables), J.SENSOR_SILENCES_SQL, df.columns)


def test_hourly_health(spark, tables, tmp_path):
    df = J.sensor_hourly_health(spark, tables, str(tmp_path / "health"))
    assert_same(df, duck(tables), J.SENSOR_HOURLY_HEALTH_SQL, df.columns)
    pages, after = [], None
    while page := health_page(df, after, 7).collect():
        pages += page
        after = page[-1].sensor_id, page[-1].hour_start
    assert pages == df.orderBy("sensor_id", "hour_start").collect()


def test_rescore_is_score_subset(spark, tables):
    late = {r.reading_id for r in J.late_readings(spark, tables).collect()}
    scored = [r for r in scoring_jobs.score_readings(spark, tables).collect() if r.reading_id in late]
    got = J.rescore_late_readings(spark, tables).collect()
    key = lambda r: (r.reading_id, r.window_start, str(r.z_score))
    assert sorted(map(key, got)) == sorted(map(key, scored))


def test_dedup_twice_same(spark, tables, tmp_path):
    out = str(tmp_path / "dedup")
    first = sorted(J.dedup_reading_store(spark, tables, out).collect(), key=lambda r: r.reading_id)
    second = sorted(J.dedup_reading_store(spark, tables, out).collect(), key=lambda r: r.reading_id)
    ids = duck(tables).sql("SELECT count(DISTINCT reading_id) FROM sensor_readings").fetchall()[0][0]
    assert len(first) == ids
    assert [r.reading_id for r in first] == [r.reading_id for r in second]
