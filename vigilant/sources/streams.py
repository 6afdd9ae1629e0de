"""Message streams in and out: Kafka topics in production, Parquet folders offline.

A source or sink is named ``kafka://host:port[,host:port]/topic`` for a topic
or by a folder path.  Both carry the same columns - ``key`` and ``value``
bytes plus ``msg_id`` and ``received_at`` on the way in - so the jobs do not
care which one they run on.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vigilant.streaming.common import read_folder_stream, read_topic_stream, start

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
])


def _topic(source: str) -> tuple[str, str] | None:
    if not source.startswith("kafka://"):
        return None
    parsed = urlparse(source)
    return parsed.netloc, parsed.path.lstrip("/")


def read_message_stream(spark: SparkSession, source: str, starting: str = "latest",
                        schema: T.StructType = MESSAGE_SCHEMA,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic from ``starting`` offsets, or stream a folder oldest file first."""
    topic = _topic(source)
    if topic is not None:
        return read_topic_stream(spark, topic[0], topic[1], starting)
    return read_folder_stream(spark, source, schema, max_files_per_trigger)


def publish_messages(df: DataFrame, sink: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append (key, value) messages to a topic, or to a folder with Spark's exactly-once file sink.

    ``key`` may be absent (unkeyed readings); strings are sent as UTF-8.  A folder
    also keeps ``msg_id`` and ``received_at``, which a topic sets itself.
    """
    key = F.col("key").cast("binary") if "key" in df.columns else F.lit(None).cast("binary")
    topic = _topic(sink)
    kept = [name for name in ("msg_id", "received_at") if topic is None and name in df.columns]
    out = df.select(*kept, key.alias("key"), F.col("value").cast("binary").alias("value"))
    writer = out.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if topic is not None:
        writer = (writer.format("kafka").option("kafka.bootstrap.servers", topic[0])
                  .option("topic", topic[1]))
    else:
        writer = writer.format("parquet").option("path", sink)
    return start(writer, trigger)
