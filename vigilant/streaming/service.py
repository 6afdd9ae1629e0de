"""The whole service as linked streams: from raw device messages to stored alerts.

    messages -> bridge -> readings topic -> readings store -> on-time filter
             -> scoring -> alerts topic -> delivery -> stored alerts, outbox

Every link is a streaming query with its own checkpoint that reads what the link
before it has finished.  So any of them may be stopped and started again, or run
on another schedule, without losing or repeating a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vigilant.schemas import SENSOR_READINGS
from vigilant.sources.streams import MESSAGE_SCHEMA, publish_messages, read_message_stream
from vigilant.streaming import bridge, delivery, ontime, scoring
from vigilant.streaming.common import read_folder_stream

ALL_THERE_IS = {"availableNow": True}


class AlertService:
    """The links over one source of raw messages (msg_id, received_at, value).

    ``folder`` holds the topics, the readings store and the checkpoints;
    alerts are appended to ``store``, with ids from ``first_id`` on.  A model
    saved at ``model_path`` gates them.
    """

    def __init__(self, spark: SparkSession, raw: DataFrame, folder: str, store: str, first_id: int,
                 model_path: str | None = None):
        self.spark, self.raw, self.folder, self.store = spark, raw, folder, store
        self.first_id, self.model_path = first_id, model_path

    def _checkpoint(self, link: str) -> str:
        return f"{self.folder}/checkpoints/{link}"

    def forward(self, trigger: dict | None = None) -> StreamingQuery:
        """Accepted messages to the readings topic, the others to quarantine."""
        return bridge.start_bridge(self.raw, f"{self.folder}/readings-topic", f"{self.folder}/quarantine",
                                   self._checkpoint("bridge"), trigger=trigger)

    def store_readings(self, trigger: dict | None = None) -> StreamingQuery:
        topic = read_message_stream(self.spark, f"{self.folder}/readings-topic/batch=*", schema=_FORWARDED)
        return bridge.start_forwarded_store(topic, f"{self.folder}/readings", self._checkpoint("readings"), trigger)

    def leave_out_late(self, trigger: dict | None = None) -> StreamingQuery:
        readings = read_folder_stream(self.spark, f"{self.folder}/readings", SENSOR_READINGS)
        return ontime.start_ontime_filter(readings, f"{self.folder}/ontime", self._checkpoint("ontime"),
                                          trigger=trigger, order=("reading_id", "reading_id"))

    def publish_alerts(self, trigger: dict | None = None) -> StreamingQuery:
        readings = read_folder_stream(self.spark, f"{self.folder}/ontime/batch=*", SENSOR_READINGS)
        return publish_messages(scoring.alert_records(readings), f"{self.folder}/alerts-topic",
                                self._checkpoint("alerts"), trigger)

    def deliver(self, trigger: dict | None = None) -> StreamingQuery:
        alerts = read_message_stream(self.spark, f"{self.folder}/alerts-topic", schema=MESSAGE_SCHEMA)
        return delivery.start_delivery(alerts, self.store, self._checkpoint("delivery"), self.first_id,
                                       model_path=self.model_path, trigger=trigger)

    def catch_up(self) -> None:
        """Run every link over all that there is, one after another."""
        for link in (self.forward, self.store_readings, self.leave_out_late, self.publish_alerts, self.deliver):
            _finish(link(ALL_THERE_IS))

    def close(self) -> None:
        """At the end of all input: close every window and deliver what waits."""
        for tag in ("end", "end-closing"):
            ontime.close_input(self.spark, f"{self.folder}/ontime", tag)
            _finish(self.publish_alerts(ALL_THERE_IS))
        _finish(self.deliver(ALL_THERE_IS))
        delivery.drain(self.spark, self.store, self.first_id, model_path=self.model_path)


_FORWARDED = "msg_id long, received_at timestamp, value string"


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
