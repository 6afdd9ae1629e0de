"""Scoring rules on small hand-made windows, and alert-page edge cases."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest

from vigilant.operators import scoring
from vigilant.functions.severity import severity_of

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
SCHEMA = "reading_id long, sensor_id string, time timestamp, temperature double"


def _readings(spark, temps, times=None, sensor="s1"):
    times = times or [0] * len(temps)
    return spark.createDataFrame(
        [(i, sensor, T0 + timedelta(seconds=t), v) for i, (t, v) in enumerate(zip(times, temps))], SCHEMA)


def _scores(spark, temps, times=None, closed_end=True):
    rows = scoring.score_readings(_readings(spark, temps, times), closed_end=closed_end).collect()
    return sorted(rows, key=lambda r: (r.reading_id, r.window_start))


def test_single_reading(spark):
    (r,) = _scores(spark, [20.0])
    assert (r.mean_temp, r.stddev_temp, r.z_score, r.severity) == (20.0, None, 0.0, "NORMAL")


def test_constant_window_over_partitions(spark):
    df = _readings(spark, [24.44] * 10, list(range(10))).repartition(3)
    rows = scoring.score_readings(df).collect()
    assert all(r.stddev_temp == 0.0 and r.mean_temp == 24.44 and r.severity == "NORMAL" for r in rows)


def test_pair_and_null(spark):
    a, b = _scores(spark, [20.0, 22.0])
    assert math.isclose(abs(a.z_score), 0.707107, abs_tol=1e-6) and a.severity == b.severity == "LOW"
    rows = _scores(spark, [20.0, 22.0, 24.0, None])
    assert [r.severity for r in rows] == ["MEDIUM", "NORMAL", "MEDIUM", "NORMAL"]
    assert rows[3].z_score is None


def test_five_values_twice(spark):
    rows = _scores(spark, [20.0, 21.0, 22.0, 23.0, 24.0] * 2)
    sev = {r.temperature: r.severity for r in rows}
    assert sev == {20.0: "HIGH", 24.0: "HIGH", 21.0: "LOW", 23.0: "LOW", 22.0: "NORMAL"}
    rows = _scores(spark, [20.0, 21.0, 22.0, 23.0, 24.0, 20.0, 21.0, 22.0, 23.0, 34.0])
    top = [r for r in rows if r.temperature == 34.0][0]
    assert math.isclose(top.z_score, 2.694439, abs_tol=1e-6) and top.severity == "CRITICAL"


def test_boundary_reading_scored_twice(spark):
    rows = _scores(spark, [20.0, 22.0, 24.0, 30.0, 32.0, 34.0], [0, 10, 20, 30, 40, 50])
    assert len(rows) == 7
    zs = sorted(r.z_score for r in rows if r.reading_id == 3)
    assert [round(z, 6) for z in zs] == [-1.0, 4.0]
    assert len(_scores(spark, [20.0, 22.0, 24.0, 30.0, 32.0, 34.0], [0, 10, 20, 30, 40, 50],
                       closed_end=False)) == 6


def test_nan_temperature_makes_window_critical(spark):
    rows = _scores(spark, [20.0, float("nan"), 22.0])
    assert all(math.isnan(r.mean_temp) and r.severity == "CRITICAL" for r in rows)


@pytest.mark.parametrize("z,grade", [(0.5, "NORMAL"), (0.8, "LOW"), (1.2, "MEDIUM"), (1.5, "HIGH"),
                                     (-1.51, "CRITICAL"), (None, "NORMAL"), (float("nan"), "CRITICAL")])
def test_thresholds(spark, z, grade):
    df = spark.createDataFrame([(z,)], "z double")
    assert df.select(severity_of(df.z).alias("s")).first().s == grade


def _sent_alerts(spark):
    rows = [(1, "s1", 20.0, 1.0, "MEDIUM", 0), (2, "s1", 21.0, 1.3, "HIGH", 30),
            (3, "s1", 22.0, 0.6, "LOW", 91), (4, "s1", 23.0, 0.9, "MEDIUM", 92)]
    return spark.createDataFrame(
        [(i, s, t, z, sev, T0 + timedelta(seconds=sec)) for i, s, t, z, sev, sec in rows],
        "id long, sensor_id string, temperature double, z_score double, severity string, time timestamp")
