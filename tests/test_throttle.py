"""The chunked parallel throttle against a plain sequential fold."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pytest
from vigilant.plans import  throttle_jobs

RANK = {"LOW": 1, "MEDIUM": 2, "HIGH": 3, "CRITICAL": 4}
T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def reference_fold(rows, cooldown_us):
    """Whether each of the (key, clock, rank) rows is sent, one row after another."""
    memory, out = {}, []
    for key, clock, rank in rows:
        last = memory.get(key)
        out.append(last is None or clock > last[0] + cooldown_us or rank > last[1])
        if out[-1]:
            memory[key] = (clock, rank)
    return out


def test_cooldown_sweep_law(spark, sf01):
    sweep = {(r.cooldown_s, r.severity): r.sent_count
             for r in throttle_jobs.cooldown_sweep(spark, sf01).collect()}
    sent = throttle_jobs.throttle_alerts(spark, sf01).groupBy("severity").count().collect()
    assert {r.severity: r["count"] for r in sent} == {s: n for (c, s), n in sweep.items() if c == 60}


def test_readings_to_sent_alerts_statement(spark, sf01):
    from tests.oracle import assert_same, duck
    df = throttle_jobs.readings_to_sent_alerts(spark, sf01)
    assert_same(df, duck(sf01), throttle_jobs.READINGS_TO_SENT_ALERTS_SQL,
                ["reading_id", "window_start", "sensor_id", "severity"])


def test_alert_escalations_match_python(spark, sf01):
    sent = sorted(throttle_jobs.throttle_alerts(spark, sf01).collect(),
                  key=lambda a: (a.sensor_id, a.time, a.msg_id))
    want = {}
    for prev, cur in zip(sent, sent[1:]):
        if prev.sensor_id == cur.sensor_id:
            gap = (cur.time - prev.time).total_seconds()
            if gap <= 60:
                want[cur.msg_id] = gap
                assert RANK[cur.severity] > RANK[prev.severity]
    got = {r.msg_id: r.seconds_since_previous for r in throttle_jobs.alert_escalations(spark, sf01).collect()}
    assert got == want and len(got) > 0
