"""Batch jobs over the raw message tables: bridge validation and alert decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilant.operators import delays
from vigilant.operators import messages as M
from vigilant.operators import scoring
from vigilant.sources.tables import read_alert_messages, read_messages

VERDICT_COLUMNS = ["msg_id", "reject_reason", "sensor_id", "temperature", "humidity", "timestamp"]


def validate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw device message judged by the bridge's lenient rules."""
    raw = read_messages(spark, tables_dir, ["msg_id", "value"])
    return M.validate_readings(raw, strict=False).select(*VERDICT_COLUMNS)


def validate_messages_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw device message judged by the stricter rules."""
    raw = read_messages(spark, tables_dir, ["msg_id", "value"])
    return M.validate_readings(raw, strict=True).select(*VERDICT_COLUMNS)


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages (NULL reason) and rejects per reason."""
    return (validate_messages(spark, tables_dir).groupBy("reject_reason")
            .agg(F.count(F.lit(1)).alias("message_count")))


def message_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_messages(spark, tables_dir, ["msg_id", "value"])
    return M.readings_from_messages(raw)


def messages_to_alert_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages to alert candidates in one batch: judge, parse, time, score, grade."""
    readings = message_readings(spark, tables_dir)
    # One pass over the judged messages: judging runs in Python and is not repeated.
    return scoring.alert_candidates(scoring.score_readings(readings, "30 seconds", closed_end=True,
                                                           single_pass=True))


def decode_alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert-topic records decoded, each bad one with a reject reason."""
    raw = read_alert_messages(spark, tables_dir, ["msg_id", "value"])
    return M.decode_alerts(raw).select("msg_id", "reject_reason", "sensor_id", "temperature",
                                       "z_score", "severity", "time")


def valid_alert_messages(spark: SparkSession, tables_dir: str, with_published: bool = False) -> DataFrame:
    columns = ["msg_id", "published_at", "value"] if with_published else ["msg_id", "value"]
    raw = read_alert_messages(spark, tables_dir, columns)
    return M.valid_alerts(M.decode_alerts(raw)).drop("reject_reason")


def alert_delay_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long alerts took from reading to topic, per hour of publication."""
    sketches = delays.delay_sketches(valid_alert_messages(spark, tables_dir, with_published=True))
    return delays.delay_figures(sketches).withColumnRenamed("span_start", "hour_start")
