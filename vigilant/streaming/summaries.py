"""Alert summaries kept up to date as alerts are stored.

Each micro-batch of new alerts is counted on its own and added to two small
tables, so dashboards and statistics never scan the alerts again:

    <folder>/counts/batch=   alerts per sensor, severity and UTC hour
    <folder>/newest/batch=   the newest alerts after that batch

A batch's counts hold its own alerts alone.  Every tenth also takes in all
counts before it, so a reader adds up at most ten folders.  A batch that is
replayed finds its folders in place and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigilant.functions.timecols import window_start
from vigilant.operators.alert_queries import newest_alerts, page_figures
from vigilant.schemas import SENSOR_ALERTS
from vigilant.sources.sinks import append_batch, committed
from vigilant.streaming.common import committed_batches, start

KEYS = ["sensor_id", "severity", "hour_start"]
COUNTS_SCHEMA = ("sensor_id string, severity string, hour_start timestamp, "
                 "alert_count long, last_alert_time timestamp")
#: Alerts kept in full: the largest page that can be answered without the alerts table.
NEWEST = 50
MERGE_EVERY = 10


def count_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts per sensor, severity and UTC hour; NULL is a value of its own in each."""
    return (alerts.withColumn("hour_start", window_start(F.col("time"), 3600)).groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("alert_count"), F.max("time").alias("last_alert_time")))


def merge_counts(counts: DataFrame) -> DataFrame:
    """Counts of several batches as those of all their alerts together."""
    return counts.groupBy(*KEYS).agg(F.sum("alert_count").alias("alert_count"),
                                     F.max("last_alert_time").alias("last_alert_time"))


def _counts_until(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The counts that make up all batches up to ``batch_id``, not yet merged."""
    merged = (batch_id + 1) // MERGE_EVERY * MERGE_EVERY - 1
    parts = [f"{folder}/counts/batch={part}" for part in range(max(merged, 0), batch_id + 1)]
    return spark.read.schema(COUNTS_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], COUNTS_SCHEMA)


def summary_batch(alerts: DataFrame, batch_id: int, folder: str) -> None:
    """Add a micro-batch of newly stored alerts to the summaries in ``folder``."""
    spark = alerts.sparkSession
    if not committed(spark, f"{folder}/counts/batch={batch_id}"):
        counts = count_alerts(alerts)
        if (batch_id + 1) % MERGE_EVERY == 0:
            counts = merge_counts(counts.unionByName(_counts_until(spark, folder, batch_id - 1)))
        append_batch(counts, f"{folder}/counts", batch_id)
    newest = alerts.select(*SENSOR_ALERTS.fieldNames())
    if batch_id > 0:
        newest = newest.unionByName(
            spark.read.schema(SENSOR_ALERTS).parquet(f"{folder}/newest/batch={batch_id - 1}"))
    # Written last: a batch counts as summarised once its newest alerts are there.
    append_batch(newest_alerts(newest, limit=NEWEST), f"{folder}/newest", batch_id)


def start_summaries(alerts: DataFrame, folder: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Summarise a stream of stored alerts (the columns of the stored alerts table)."""
    writer = (alerts.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: summary_batch(batch, batch_id, folder)))
    return start(writer, trigger)


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per sensor, severity and UTC hour over all batches so far."""
    done = committed_batches(spark, f"{folder}/newest")
    return merge_counts(_counts_until(spark, folder, done[-1] if done else -1))


def read_newest(spark: SparkSession, folder: str) -> DataFrame:
    """The newest alerts over all batches so far, at most ``NEWEST``."""
    done = committed_batches(spark, f"{folder}/newest")
    if not done:
        return spark.createDataFrame([], SENSOR_ALERTS)
    return spark.read.schema(SENSOR_ALERTS).parquet(f"{folder}/newest/batch={done[-1]}")


def summarised_figures(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """The dashboard's headline figures, from the summaries alone."""
    if limit > NEWEST:
        raise ValueError(f"the summaries hold the newest {NEWEST} alerts only")
    return page_figures(newest_alerts(read_newest(spark, folder), limit=limit),
                        read_counts(spark, folder).select("severity", "alert_count"))
