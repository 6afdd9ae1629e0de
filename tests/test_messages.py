"""Judging device messages, decoding and encoding alerts, notification texts."""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from vigilant.functions import jsonjudge
from vigilant.operators import messages
from vigilant.plans import message_jobs

BASE = {"sensor_id": "s1", "temperature": 21.5, "humidity": 40, "timestamp": 1704067200.9}


def _payload(**changes):
    doc = dict(BASE)
    for key, value in changes.items():
        if value is _DROP:
            doc.pop(key)
        else:
            doc[key] = value
    return json.dumps(doc).encode()


_DROP = object()

# (payload, lenient reason, strict reason); the payloads are made up for the test.
CASES = [
    (_payload(), None, None),
    (_payload(extra="x" * 50), None, None),
    (_payload(sensor_id=""), None, None),
    (_payload(humidity=_DROP), "missing:humidity", "missing:humidity"),
    (_payload(sensor_id=7, timestamp=_DROP), "missing:timestamp", "missing:timestamp"),
    (b'{"sensor_id":"s1","Temperature":21.5,"humidity":40,"timestamp":1}', "missing:temperature",
     "missing:temperature"),
    (_payload(sensor_id=7), "type:sensor_id", "type:sensor_id"),
    (_payload(temperature="21.5"), "type:temperature", "type:temperature"),
    (_payload(temperature=None), "type:temperature", "type:temperature"),
    (_payload(temperature=[1]), "type:temperature", "type:temperature"),
    (_payload(temperature=True), None, "type:temperature"),
    (b'{"sensor_id":"s1","temperature":1e999,"humidity":40,"timestamp":1}', None, "type:temperature"),
    (b'{"sensor_id":"s1","temperature":NaN,"humidity":40,"timestamp":1}', None, "malformed"),
    (b'{"sensor_id":"s1","temperature":Infinity,"humidity":40,"timestamp":1}', None, "malformed"),
    (b'{"sensor_id":"s1","temperature":1,"temperature":2,"humidity":40,"timestamp":1}', None, "malformed"),
    (b'{"sensor_id":"s1","temperature":21.5', "malformed", "malformed"),
    (_payload() + b" trailing", "malformed", "malformed"),
    (b'\xff\xfe{}', "malformed", "malformed"),
    (b"7", "malformed", "malformed"),
    (b"[1]", "malformed", "malformed"),
    (b"", "malformed", "malformed"),
    (b"  " + _payload() + b"\n", None, None),
    (b'{"sensor_id":"\\ud800","temperature":1,"humidity":40,"timestamp":1}', None, None),
]


@pytest.mark.parametrize("payload,lenient,strict", CASES)
def test_judge_rules(payload, lenient, strict):
    assert jsonjudge.judge_reading(payload, strict=False)[0] == lenient
    assert jsonjudge.judge_reading(payload, strict=True)[0] == strict


def test_judging_in_spark_keeps_values(spark):
    rows = [(i, p) for i, (p, _, _) in enumerate(CASES)]
    raw = spark.createDataFrame(rows, "msg_id long, value binary")
    got = {r.msg_id: r for r in messages.validate_readings(raw).collect()}
    for i, (_, lenient, _) in enumerate(CASES):
        assert got[i].reject_reason == lenient
    assert got[0].sensor_id == "s1" and got[0].temperature == 21.5 and got[0].humidity == 40.0
    assert got[10].temperature is None            # a boolean carries no value
    assert math.isinf(got[11].temperature)        # 1e999 reads as infinity
    assert math.isnan(got[12].temperature)        # NaN survives the pandas step
    assert got[len(CASES) - 1].sensor_id == "?"   # a lone surrogate escape cannot be UTF-8


def test_event_time(spark):
    df = spark.createDataFrame([(1704067200.9,), (-0.5,), (float("nan"),), (float("inf"),), (1e300,), (None,)],
                               "timestamp double")
    got = [r.time for r in messages.with_event_time(df).collect()]
    assert got[0].isoformat().startswith("2024-01-01T00:00:00")
    assert got[1].isoformat().startswith("1969-12-31T23:59:59")
    assert got[2:] == [None, None, None, None]


def test_strict_accepts_subset_of_lenient(spark, sf01):
    lenient = {r.msg_id: r for r in message_jobs.validate_messages(spark, sf01).collect()}
    strict = message_jobs.validate_messages_strict(spark, sf01).collect()
    raw = {r.msg_id: bytes(r.value) for r in spark.read.parquet(f"{sf01}/sensor_messages.parquet").collect()}
    by_bytes = {}
    for r in strict:
        if r.reject_reason is None:
            other = lenient[r.msg_id]
            assert other.reject_reason is None
            assert (other.sensor_id, other.temperature, other.humidity) == (r.sensor_id, r.temperature, r.humidity)
        by_bytes.setdefault(raw[r.msg_id], set()).add(r.reject_reason)
    assert all(len(v) == 1 for v in by_bytes.values())


ALERT = {"sensor_id": "s1", "temperature": 30.0, "z_score": 4.0, "severity": "CRITICAL",
         "time": "2024-01-01T00:00:30.000Z"}


@pytest.mark.parametrize("change,reason", [
    ({}, None), ({"extra": 1}, None), ({"severity": None}, "missing:severity"),
    ({"sensor_id": 5}, "type:sensor_id"), ({"temperature": "30"}, "type:temperature"),
    ({"z_score": float("inf")}, "type:z_score"), ({"severity": "critical"}, "type:severity"),
    ({"time": "2024-01-01 00:00:30"}, "type:time"), ({"time": "2024-02-30T00:00:00.000Z"}, "type:time"),
])
def test_decode_rules(change, reason):
    doc = {**ALERT, **change}
    assert jsonjudge.judge_alert(json.dumps(doc).encode())[0] == reason


def test_encode_decode_round_trip(spark):
    alerts = spark.createDataFrame(
        [("s1", 30.0, 4.0, "CRITICAL", datetime(2024, 1, 1, 0, 0, 30, tzinfo=timezone.utc)),
         ("s2", 21.53, -0.7071067811865476, "LOW", datetime(2024, 1, 1, 0, 1, 0, tzinfo=timezone.utc)),
         ("s3", None, 1.0e7, "MEDIUM", datetime(2024, 1, 1, 0, 2, 0, tzinfo=timezone.utc))],
        "sensor_id string, temperature double, z_score double, severity string, time timestamp")
    encoded = messages.encode_alerts(alerts).withColumn("msg_id", F.monotonically_increasing_id())
    first = encoded.orderBy("sensor_id").first()
    assert first.key == "s1"
    assert json.loads(first.value) == ALERT
    assert list(json.loads(first.value)) == list(ALERT)
    decoded = messages.decode_alerts(encoded.select("msg_id", F.col("value").cast("binary").alias("value")))
    rows = {r.sensor_id: r for r in decoded.collect() if r.reject_reason is None}
    assert rows["s2"].z_score == -0.7071067811865476 and rows["s2"].temperature == 21.53
    assert rows["s1"].time == alerts.orderBy("sensor_id").first().time
    assert "s3" not in rows        # the NULL temperature is omitted, so the record is incomplete


def test_non_finite_numbers_are_encoded_as_numbers(spark):
    rows = [('x","z_score":"NaN', float("nan"), float("-inf")), ("NaN", 1.5, float("inf"))]
    alerts = spark.createDataFrame(rows, "sensor_id string, temperature double, z_score double") \
        .selectExpr("*", "'CRITICAL' severity", "timestamp'2024-01-01' time")
    bodies = [json.loads(r.value) for r in messages.encode_alerts(alerts).collect()]
    assert [repr((b["sensor_id"], b["temperature"], b["z_score"])) for b in bodies] == [repr(row) for row in rows]


def test_each_message_is_judged_once(spark, sf001):
    from vigilant.plans import message_jobs
    for job in (message_jobs.valid_alert_messages, message_jobs.messages_to_alert_candidates):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1


def test_long_integers_and_foreign_digits():
    # Made-up payloads at the edges of the number and time formats.
    from vigilant.functions import jsonjudge
    body = '{"sensor_id":"s","temperature":1.5,"humidity":2,"timestamp":3,"x":' + "9" * 5000 + "}"
    assert jsonjudge.judge_reading(body.encode())[0] is None
    alert = '{"sensor_id":"s","temperature":1.5,"z_score":2.0,"severity":"LOW","time":"2025-06-01T00:00:3%s.000Z"}'
    assert jsonjudge.judge_alert((alert % "0").encode())[0] is None
    assert jsonjudge.judge_alert((alert % "\u0663").encode())[0] is not None
