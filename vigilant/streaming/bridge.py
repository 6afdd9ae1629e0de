"""Bridge and reading store: raw device messages to forwarded messages and stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigilant.functions.timecols import utc_text
from vigilant.operators import messages
from vigilant.sources.sinks import append_batch
from vigilant.streaming.common import start


def forwarded(judged: DataFrame) -> DataFrame:
    """Accepted messages, forwarded as the JSON text they arrived with.

    Accepted payloads are valid UTF-8 JSON objects, so the text is forwarded
    unchanged: every value (booleans, NaN, extra fields) means what it meant
    on arrival, and ``parse_readings`` reads it with the fixed schema.
    """
    arrival = [name for name in ("received_at",) if name in judged.columns]
    return messages.accepted(judged).select("msg_id", *arrival, F.col("value").cast("string").alias("value"))


def quarantined(judged: DataFrame) -> DataFrame:
    return messages.rejected(judged).select("msg_id", "value", "reject_reason")


def bridge_batch(batch: DataFrame, batch_id: int, out_dir: str, quarantine_dir: str,
                 strict: bool = False) -> None:
    """Judge one micro-batch; forward accepted messages and quarantine the rest.

    Both outputs go to ``batch=<id>`` folders that appear when complete and are
    never written again, so those who follow the folder read each message once.
    """
    arrival = [name for name in ("received_at",) if name in batch.columns]
    judged = messages.validate_readings(batch.select("msg_id", *arrival, "value"), strict).persist()
    try:
        append_batch(forwarded(judged), out_dir, batch_id)
        append_batch(quarantined(judged), quarantine_dir, batch_id)
    finally:
        judged.unpersist()


def start_bridge(raw: DataFrame, out_dir: str, quarantine_dir: str, checkpoint: str,
                 strict: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Validate a raw message stream, forwarding accepted messages and quarantining rejects."""
    writer = (raw.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: bridge_batch(df, bid, out_dir, quarantine_dir, strict)))
    return start(writer, trigger)


def start_reading_store(raw: DataFrame, store_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Parse accepted messages into readings and append them to the store.

    The store is Parquet partitioned by UTC reading date, written by Spark's
    file sink, whose commit log makes a replayed micro-batch add nothing.
    Late readings are stored like any other; nothing is deduplicated.
    """
    return _store(messages.readings_from_messages(raw), store_dir, checkpoint, trigger)


def start_forwarded_store(forwarded_messages: DataFrame, store_dir: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Append the readings of messages that a bridge has accepted to the store.
    Being valid, they are parsed with the fixed schema and not judged again."""
    wire = messages.with_event_time(messages.parse_readings(forwarded_messages))
    return _store(wire.select(F.col("msg_id").alias("reading_id"), "time", "sensor_id", "temperature", "humidity",
                              F.col("received_at").alias("arrived_at")), store_dir, checkpoint, trigger)


def _store(readings: DataFrame, store_dir: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    dated = readings.withColumn("date", F.coalesce(utc_text(F.col("time"), "yyyy-MM-dd"),
                                                   F.lit("unknown")))
    writer = (dated.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .partitionBy("date").outputMode("append").option("path", store_dir))
    return start(writer, trigger)
