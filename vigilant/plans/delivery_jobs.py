"""Batch alert delivery and alert encoding jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilant.config import input_fingerprint, job_dir
from vigilant.operators import delivery, messages
from vigilant.plans import scoring_jobs
from vigilant.sources.tables import read_alert_messages, read_alert_table

COOLDOWN_S = 60


def encode_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert candidates as keyed JSON records for the alerts topic."""
    encoded = messages.encode_alerts(scoring_jobs.alert_candidates(spark, tables_dir))
    return encoded.select("reading_id", "window_start", "key", "value")


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decode_alerts(read_alert_messages(spark, tables_dir, ["msg_id", "value"]))


def deliver_alerts(spark: SparkSession, tables_dir: str, gate=None, out_dir: str | None = None,
                   job: str = "delivery", **settings) -> DataFrame:
    """One delivery of a folder's alert records, appended to the store in ``out_dir``.

    New ids follow the largest one in either the given stored alerts or that
    store, so several inputs may be delivered to one store, also at once.  The
    alert queries show them when they are given that store.
    ``settings`` tell deliveries with different gates apart.
    """
    target = out_dir or job_dir(spark, job, tables_dir, cooldown=COOLDOWN_S, **settings)
    batch = input_fingerprint(spark, tables_dir)
    if delivery.is_delivered(spark, target, batch):
        return delivery.read_delivery(spark, target, batch)
    # Judged once and reused by the throttle's passes and the quarantine.
    decoded = _decoded(spark, tables_dir).checkpoint(eager=True)
    valid = messages.valid_alerts(decoded).drop("reject_reason")
    rejects = decoded.filter(F.col("reject_reason").isNotNull()).select("msg_id", "reject_reason")
    delivered = delivery.deliver(valid, read_alert_table(spark, tables_dir, ["id"]), target, COOLDOWN_S, gate)
    return delivery.write_delivery(delivered, rejects, target, batch)


def deliver_alerts_open_gate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delivery with no model (an open gate): decode, throttle, store with new ids, notify.

    Undecodable records go to a quarantine folder with their reason; the
    stored alerts and outbox are written under the job's folder, once for
    the same input.
    """
    return deliver_alerts(spark, tables_dir, None, out_dir, "delivery_open_gate")
