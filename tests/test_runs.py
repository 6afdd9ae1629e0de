"""Incidents and stuck runs against plain loops, with stretches over many slices."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta, timezone

import pytest

from tests.oracle import assert_same, duck
from vigilant.operators.runs import alert_incidents, stuck_runs
from vigilant.plans import reading_jobs, throttle_jobs

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def test_stuck_runs_equal_a_loop(spark):
    draw = random.Random(2)
    rows, now = [], 0
    for n in range(1500):
        now += draw.choice([0, 1, 5, 40, 900])
        value = draw.choice([20.0, 20.0, 20.0, 21.0, float("nan"), None]) if n % 300 > 60 else 19.5
        rows.append((n ^ 5, draw.choice(["a", "a", "a", "b", None]), value, T0 + timedelta(seconds=now)))
    copies = rows + rows[::3] + [(9000, "a", 20.0, None)]
    found = stuck_runs(spark.createDataFrame(copies, "reading_id long, sensor_id string, temperature double, time timestamp"))
    want = set()
    for sensor in ("a", "b"):
        kept = sorted((t, i, v) for i, s, v, t in rows if s == sensor and v is not None and v == v)
        start = 0
        for end in range(1, len(kept) + 1):
            if end == len(kept) or kept[end][2] != kept[start][2]:
                if end - start > 1:
                    want.add((sensor, kept[start][1], kept[start][2], end - start, kept[start][0], kept[end - 1][0]))
                start = end
    got = [(r.sensor_id, r.first_reading_id, r.temperature, r.readings, r.started_at.astimezone(timezone.utc),
            r.ended_at.astimezone(timezone.utc)) for r in found.collect()]
    assert len(got) == len(want) and set(got) == want
    assert max(end - start for *_, start, end in want) > timedelta(hours=1)


def test_incidents_equal_a_loop(spark):
    draw = random.Random(7)
    rows, now = [], 0
    for n in range(900):
        now += draw.choice([0, 10, 60, 61]) if n % 300 > 100 else draw.choice([5, 60])
        rows.append((draw.choice("ab"), 20.0 + n % 2, draw.choice([-2.0, 1.0]), draw.choice(["LOW", "HIGH"]),
                     T0 + timedelta(seconds=now)))
    schema = "sensor_id string, temperature double, z_score double, severity string, time timestamp"
    alerts = spark.createDataFrame(rows + rows[::4], schema)
    got = {(r.sensor_id, r.started_at.astimezone(timezone.utc)):
           (r.ended_at.astimezone(timezone.utc), r.alerts, r.worst_severity, r.peak_abs_z, r.sent)
           for r in alert_incidents(alerts, spark.createDataFrame(rows[::9], schema)).collect()}
    sent, want = set(rows[::9]), {}
    for sensor in "ab":
        incident = []
        ordered = sorted({row for row in rows if row[0] == sensor}, key=lambda row: row[4])
        for row, after in zip(ordered, ordered[1:] + [None]):
            incident.append(row)
            if after is None or after[4] - row[4] > timedelta(seconds=60):
                severities = {r[3] for r in incident}
                want[sensor, incident[0][4]] = (
                    row[4], len(incident), "HIGH" if "HIGH" in severities else "LOW",
                    max(abs(r[2]) for r in incident), sum(r in sent for r in incident))
                incident = []
    assert got == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_jobs_over_tables(spark, name):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], name)
    assert_same(reading_jobs.stuck_sensor_runs(spark, tables), duck(tables), reading_jobs.STUCK_SENSOR_RUNS_SQL,
                ["sensor_id", "first_reading_id", "temperature", "readings", "started_at", "ended_at"])
    incidents = throttle_jobs.alert_incidents(spark, tables).collect()
    assert min(r.sent for r in incidents) >= 1
    assert sum(r.sent for r in incidents) == throttle_jobs.throttle_alerts(spark, tables).count()
