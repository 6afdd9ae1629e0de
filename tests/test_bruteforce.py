"""Whole-table checks against plain Python recomputations."""

from __future__ import annotations

import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from vigilant.functions import jsonjudge
from vigilant.plans import alert_jobs, message_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("strict", [False, True])
def test_validate_messages_match_python(spark, tables, strict):
    raw = spark.read.parquet(f"{tables}/sensor_messages.parquet").collect()
    want = {r.msg_id: jsonjudge.judge_reading(r.value, strict)[:5] for r in raw}
    job = message_jobs.validate_messages_strict if strict else message_jobs.validate_messages
    got = {r.msg_id: (r.reject_reason, r.sensor_id, r.temperature, r.humidity, r.timestamp)
           for r in job(spark, tables).collect()}
    assert got.keys() == want.keys()
    bad = [k for k in want if not all(_same(x, y) for x, y in zip(got[k], want[k]))]
    assert not bad, bad[:5]


def test_decode_alerts_match_python(spark, tables):
    raw = spark.read.parquet(f"{tables}/alert_messages.parquet").collect()
    want = {r.msg_id: jsonjudge.judge_alert(r.value) for r in raw}
    got = message_jobs.decode_alert_messages(spark, tables).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r.msg_id]
        assert (r.reject_reason, r.sensor_id, r.temperature, r.z_score, r.severity) == w[:5]
        assert (r.time is None) == (w[5] is None)
        if r.time is not None:
            assert int(r.time.timestamp() * 1_000_000) == w[5]


def _plain(x: float) -> str:
    text = repr(x)
    if "e" in text or "E" in text:
        text = format(Decimal(text), "f")
        text = text if "." in text else text + ".0"
    return text


def _round2(x: float) -> float:
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_notification_texts_match_python(spark, tables):
    alerts = spark.read.parquet(f"{tables}/sensor_alerts.parquet").collect()
    got = {r.id: r.message for r in alert_jobs.notification_texts(spark, tables).collect()}
    for a in alerts:
        if None in (a.sensor_id, a.temperature, a.z_score, a.severity):
            assert got[a.id] is None
            continue
        want = (f"\n\U0001F6A8 ALERT [{a.severity}]\n\nSensor: {a.sensor_id}\n"
                f"Temperature: {_plain(a.temperature)}\nZ-score: {_plain(_round2(a.z_score))}\n")
        assert got[a.id] == want, (a.id, got[a.id], want)
