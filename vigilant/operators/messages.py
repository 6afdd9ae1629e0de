"""Message operators: judge device messages, parse readings, encode and decode alerts.

Judging is a narrow, shuffle-free step.  The rules are those of Python's JSON
grammar (see ``functions.jsonjudge``), applied per Arrow batch in a pandas
UDF; everything after judging - event-time conversion, alert encoding,
filters - stays in JVM expressions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilant.functions import jsonjudge
from vigilant.functions.timecols import epoch_to_time, utc_text
from vigilant.schemas import ALERT_FIELDS, WIRE_READING

READING_VERDICT = T.StructType([
    T.StructField("reject_reason", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("nan_mask", T.IntegerType()),
])

READING_FIELDS = ["reject_reason", "sensor_id", "temperature", "humidity", "timestamp"]

ALERT_VERDICT = T.StructType([
    T.StructField("reject_reason", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
    T.StructField("severity", T.StringType()),
    T.StructField("time_us", T.LongType()),
])


def _verdict_frame(rows, columns) -> pd.DataFrame:
    frame = pd.DataFrame.from_records(rows, columns=columns)
    if frame.empty:
        frame = pd.DataFrame({c: pd.Series(dtype="object") for c in columns})
    return frame


@F.pandas_udf(READING_VERDICT)
def _judge_lenient(values: pd.Series) -> pd.DataFrame:
    rows = [jsonjudge.judge_reading(v, strict=False) for v in values]
    return _verdict_frame(rows, READING_VERDICT.fieldNames())


@F.pandas_udf(READING_VERDICT)
def _judge_strict(values: pd.Series) -> pd.DataFrame:
    rows = [jsonjudge.judge_reading(v, strict=True) for v in values]
    return _verdict_frame(rows, READING_VERDICT.fieldNames())


@F.pandas_udf(ALERT_VERDICT)
def _judge_alert(values: pd.Series) -> pd.DataFrame:
    rows = [jsonjudge.judge_alert(v) for v in values]
    return _verdict_frame(rows, ALERT_VERDICT.fieldNames())


# A filter on the verdict would otherwise be pushed below it and judge every message twice.
_judge_lenient, _judge_strict, _judge_alert = (
    judge.asNondeterministic() for judge in (_judge_lenient, _judge_strict, _judge_alert))


def validate_readings(raw: DataFrame, strict: bool = False, value_col: str = "value") -> DataFrame:
    """Judge each raw message; add reject_reason and the four parsed fields.

    reject_reason is NULL for accepted messages, else ``malformed``,
    ``missing:<field>`` or ``type:<field>`` for the first failed check.
    Other columns of ``raw`` pass through.
    """
    judge = _judge_strict if strict else _judge_lenient
    verdict = judge(F.col(value_col))
    keep = [c for c in raw.columns if c != value_col and c not in READING_VERDICT.fieldNames()]
    judged = raw.select(*keep, F.col(value_col), verdict.alias("_verdict"))
    mask = F.col("_verdict.nan_mask")

    def number(field: str, bit: int):
        value = F.col(f"_verdict.{field}")
        return F.when((mask.bitwiseAND(F.lit(bit))) != 0, F.lit(float("nan"))).otherwise(value)

    return judged.select(
        *keep, F.col(value_col), F.col("_verdict.reject_reason").alias("reject_reason"),
        F.col("_verdict.sensor_id").alias("sensor_id"), number("temperature", 1).alias("temperature"),
        number("humidity", 2).alias("humidity"), number("timestamp", 4).alias("timestamp"))


def accepted(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reject_reason").isNull())


def rejected(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reject_reason").isNotNull())


def parse_readings(forwarded: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse messages the bridge already accepted with the fixed wire schema.

    This is the scoring job's cheap JVM parse (``from_json``) of the readings
    topic; raw device messages must go through ``validate_readings`` first.
    Other columns pass through.
    """
    parsed = F.from_json(F.col(value_col).cast("string"), WIRE_READING)
    keep = [c for c in forwarded.columns if c != value_col]
    return forwarded.select(*keep, parsed.alias("_wire")).select(*keep, "_wire.*")


def with_event_time(wire: DataFrame, epoch_col: str = "timestamp") -> DataFrame:
    """Add ``time``: epoch seconds with the fraction dropped, NULL when unusable."""
    return wire.withColumn("time", epoch_to_time(F.col(epoch_col)))


def readings_from_messages(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Accepted messages as readings: reading_id = msg_id, time from the payload.

    When the messages carry ``received_at`` it becomes the reading's
    ``arrived_at``, the arrival order later jobs use to find late readings.
    """
    arrival = ["received_at"] if "received_at" in raw.columns else []
    judged = accepted(validate_readings(raw.select("msg_id", *arrival, "value"), strict))
    out = [F.col("msg_id").alias("reading_id"), "time", "sensor_id", "temperature", "humidity"]
    if arrival:
        out.append(F.col("received_at").alias("arrived_at"))
    return with_event_time(judged).select(*out)


# Text values can't look like this: their quotes are escaped.
_QUOTED_NUMBER = r'"(temperature|z_score)":"(NaN|-?Infinity)"'


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Key each alert by its sensor; the value is compact JSON of the five alert
    fields in wire order, NULL fields omitted, time as ISO-8601 UTC with
    milliseconds.  Non-finite numbers are written bare (``NaN``, ``Infinity``),
    as lenient JSON readers take them for numbers."""
    body = F.struct(F.col("sensor_id"), F.col("temperature"), F.col("z_score"), F.col("severity"),
                    utc_text(F.col("time"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("time"))
    return alerts.withColumn("key", F.col("sensor_id").cast("string")) \
                 .withColumn("value", F.regexp_replace(F.to_json(body), _QUOTED_NUMBER, r'"$1":$2'))


def decode_alerts(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Decode alert records; each bad record gets a reject_reason instead of failing.

    Adds reject_reason and the five alert fields (time as a timestamp); other
    columns pass through.  Rejected rows carry NULL fields.
    """
    verdict = _judge_alert(F.col(value_col))
    keep = [c for c in messages.columns if c not in (value_col, "key") and c not in ALERT_FIELDS]
    judged = messages.select(*keep, verdict.alias("_v"))
    return judged.select(
        *keep, F.col("_v.reject_reason").alias("reject_reason"),
        F.col("_v.sensor_id").alias("sensor_id"), F.col("_v.temperature").alias("temperature"),
        F.col("_v.z_score").alias("z_score"), F.col("_v.severity").alias("severity"),
        F.timestamp_micros(F.col("_v.time_us")).alias("time"))


def valid_alerts(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reject_reason").isNull())
