"""Batch throttling jobs: which alerts a consumer would send."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilant.operators import runs
from vigilant.operators.throttle import escalations, throttle
from vigilant.plans import message_jobs, scoring_jobs
from vigilant.plans.scoring_jobs import ALERT_CANDIDATES_SQL

COOLDOWN_S = 60
# Cooldowns compared when choosing one, in seconds.
SWEEP_COOLDOWNS = (0, 30, 60, 120, 300, 600)

ALERT_OUT = ["msg_id", "sensor_id", "temperature", "z_score", "severity", "time"]
CANDIDATE_OUT = ["reading_id", "window_start", "sensor_id", "time", "temperature", "z_score",
                 "severity"]


def throttle_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded alert records throttled per sensor on event time (time, then msg_id)."""
    alerts = message_jobs.valid_alert_messages(spark, tables_dir)
    return throttle(alerts, "sensor_id", "time", ["msg_id"], [COOLDOWN_S]).select(*ALERT_OUT)


def throttle_alerts_arrival_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throttled on the arrival clock: delivery (msg_id) order, publication time as the clock."""
    alerts = message_jobs.valid_alert_messages(spark, tables_dir, with_published=True)
    sent = throttle(alerts, "sensor_id", "published_at", ["msg_id"], [COOLDOWN_S], arrival_order=True)
    return sent.select("msg_id", "published_at", *ALERT_OUT[1:])


def cooldown_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent alerts per severity for several cooldowns, all in one throttle pass."""
    alerts = message_jobs.valid_alert_messages(spark, tables_dir)
    sent = throttle(alerts, "sensor_id", "time", ["msg_id"], SWEEP_COOLDOWNS)
    return sent.groupBy("cooldown_s", "severity").agg(F.count(F.lit(1)).alias("sent_count"))


def alert_escalations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent alerts that bypassed the cooldown because their severity rose.

    Taken from the event-time throttle of the alert records; each row says
    how many seconds after the sensor's previous sent alert it went out.
    """
    sent = throttle_alerts(spark, tables_dir)
    return escalations(sent, COOLDOWN_S).select(*ALERT_OUT, "seconds_since_previous")


def alert_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's alerts grouped into incidents: alerts no more than a cooldown apart."""
    alerts = message_jobs.valid_alert_messages(spark, tables_dir).checkpoint(eager=True)  # read twice
    sent = throttle(alerts, "sensor_id", "time", ["msg_id"], [COOLDOWN_S])
    return runs.alert_incidents(alerts, sent, COOLDOWN_S)


def _throttle_candidates(candidates: DataFrame) -> DataFrame:
    return throttle(candidates, "sensor_id", "time", ["reading_id", "window_start"],
                    [COOLDOWN_S]).select(*CANDIDATE_OUT)


def readings_to_sent_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings to sent alerts: score, keep candidates, throttle per sensor."""
    return _throttle_candidates(scoring_jobs.alert_candidates(spark, tables_dir))


# Cutoffs of the absolute z-score compared when choosing one.
SWEEP_CUTOFFS = (0.5, 0.8, 1.2, 1.5, 2.0)


def alert_cutoff_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates, affected sensors and notifications for several z-score cutoffs.

    A sensor's candidates under each cutoff are throttled as a key of their own,
    so all cutoffs take one pass.
    """
    peak = F.abs("z_score")  # NaN counts as larger than any number.
    reached = F.filter(F.array(*map(F.lit, SWEEP_CUTOFFS)), lambda cutoff: peak > cutoff)
    candidates = (scoring_jobs.score_readings(spark, tables_dir)
                  .select("reading_id", "window_start", "sensor_id", "time", "severity", F.explode(reached).alias("cutoff"))
                  .withColumn("run", F.concat_ws(" ", "cutoff", "sensor_id")).checkpoint(eager=True))
    sent = throttle(candidates, "run", "time", ["reading_id", "window_start"], [COOLDOWN_S])
    counts = (candidates.select("cutoff", "sensor_id", F.lit(0).alias("sent"))
              .unionByName(sent.select("cutoff", "sensor_id", F.lit(1).alias("sent")))
              .groupBy("cutoff", "sensor_id").agg(F.count_if(F.col("sent") == 0).alias("candidates"), F.sum("sent").alias("sent"))
              .groupBy("cutoff").agg(F.sum("candidates").alias("candidates"), F.count("sensor_id").alias("sensors"),
                                     F.sum("sent").alias("sent")))
    every = spark.createDataFrame([(cutoff,) for cutoff in SWEEP_CUTOFFS], "cutoff double")
    return every.join(counts, "cutoff", "left").fillna(0, ["candidates", "sensors", "sent"])


def messages_to_sent_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages to sent alerts: judge, score, keep candidates, throttle."""
    return _throttle_candidates(message_jobs.messages_to_alert_candidates(spark, tables_dir))


# The throttle as a recursive fold: one step per candidate of each sensor, in
# (time, reading_id, window_start) order, carrying the last sent time and rank.
READINGS_TO_SENT_ALERTS_SQL = """
WITH RECURSIVE o AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY "time", reading_id, window_start) AS rn,
         CASE severity WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 ELSE 4 END AS rk,
         epoch_us("time") AS us
  FROM (""" + ALERT_CANDIDATES_SQL + """)),
f AS (
  SELECT sensor_id, rn, us AS last_us, rk AS last_rk, true AS sent FROM o WHERE rn = 1
  UNION ALL
  SELECT o.sensor_id, o.rn,
         CASE WHEN o.us > f.last_us + 60000000 OR o.rk > f.last_rk THEN o.us ELSE f.last_us END,
         CASE WHEN o.us > f.last_us + 60000000 OR o.rk > f.last_rk THEN o.rk ELSE f.last_rk END,
         o.us > f.last_us + 60000000 OR o.rk > f.last_rk
  FROM f JOIN o ON o.sensor_id = f.sensor_id AND o.rn = f.rn + 1)
SELECT o.reading_id, o.window_start, o.sensor_id, o."time", o.temperature, o.z_score, o.severity
FROM f JOIN o USING (sensor_id, rn) WHERE f.sent
"""
