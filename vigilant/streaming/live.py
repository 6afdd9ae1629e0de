"""Live alert delivery: every alert is decided on in the batch that brings it.

The throttle takes alerts in the order of arrival and measures the cooldown on
the arrival clock, so an alert never waits and is never too late, however old
its own time is.  (``vigilant.streaming.delivery`` throttles on event time
instead and corrects itself when late alerts come.)

The memory between batches is one row per sensor: clock and rank of its last sent
alert.  It is kept for silent sensors too, since an arrival clock that ran ahead
may come back.

Outputs go to the stored alerts table that the alert queries read, as batches
named after the stream, so several streams can append to one store.  The memory
is written last: a replayed batch writes only what is still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigilant.operators import messages
from vigilant.operators.alert_queries import notification_text
from vigilant.operators.forest import gate
from vigilant.operators.ordered import with_position
from vigilant.operators.throttle import STATE_SCHEMA, last_sent_state, throttle
from vigilant.sources.alert_store import reserve_ids
from vigilant.sources.sinks import append_batch, committed
from vigilant.streaming.common import start
from vigilant.streaming.delivery import saved_model

STORED_SCHEMA = ("id long, msg_id long, published_at timestamp, sensor_id string, temperature double, "
                 "z_score double, severity string, time timestamp")
STORED = [field.split()[0] for field in STORED_SCHEMA.split(", ")]


def live_batch(records: DataFrame, batch_id: int, store: str, first_id: int, name: str = "live",
               cooldown: int = 60, model_path: str | None = None) -> None:
    """Decode, gate, throttle, store and notify one batch of ``records``
    (msg_id, published_at, value)."""
    spark, batch = records.sparkSession, f"{name}-{batch_id}"
    if committed(spark, f"{store}/state/batch={batch}"):
        return
    memory = spark.createDataFrame([], STATE_SCHEMA)
    if batch_id > 0:
        memory = spark.read.schema(STATE_SCHEMA).parquet(f"{store}/state/batch={name}-{batch_id - 1}")
    if not committed(spark, f"{store}/sensor_alerts/batch={batch}"):
        decoded = messages.decode_alerts(records.select("msg_id", "published_at", "value")).checkpoint(eager=True)
        append_batch(decoded.filter("reject_reason is not null").select("msg_id", "reject_reason"),
                     f"{store}/quarantine", batch)
        passed = gate(saved_model(spark, model_path))(messages.valid_alerts(decoded)).select(*STORED[1:])
        sent = throttle(passed, "sensor_id", "published_at", ["msg_id"], [cooldown], initial_state=memory,
                        arrival_order=True).checkpoint(eager=True)
        first = reserve_ids(spark, store, sent.count(), first_id - 1)
        append_batch(with_position(sent, ["msg_id"], "id", start=first).select(*STORED),
                     f"{store}/sensor_alerts", batch)
    stored = spark.read.schema(STORED_SCHEMA).parquet(f"{store}/sensor_alerts/batch={batch}")
    append_batch(stored.select("id", notification_text(
        F.col("severity"), F.col("sensor_id"), F.col("temperature"), F.col("z_score")).alias("message")),
        f"{store}/outbox", batch)
    newest = last_sent_state(stored, "sensor_id", "published_at", ["msg_id"], arrival_order=True)
    append_batch(memory.join(newest, "key", "left_anti").unionByName(newest), f"{store}/state", batch)


def start_live_delivery(records: DataFrame, store: str, checkpoint: str, first_id: int, name: str = "live",
                        cooldown: int = 60, model_path: str | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Deliver alert records (msg_id, published_at, value) to ``store`` as they arrive.

    Ids start at ``first_id`` and rise with msg_id.  A model saved at
    ``model_path`` gates the alerts; without one every alert passes.
    """
    writer = (records.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: live_batch(batch, batch_id, store, first_id, name,
                                                               cooldown, model_path)))
    return start(writer, trigger)


def delivered_live(spark: SparkSession, store: str, name: str = "live") -> DataFrame:
    """The alerts that one stream has stored, with their notification texts."""
    def of_stream(table: str, schema: str) -> DataFrame:
        rows = spark.read.schema(f"{schema}, batch string").parquet(f"{store}/{table}")
        return rows.filter(F.regexp_replace("batch", "-[0-9]+$", "") == name).drop("batch")

    return of_stream("sensor_alerts", STORED_SCHEMA).join(of_stream("outbox", "id long, message string"), "id")
