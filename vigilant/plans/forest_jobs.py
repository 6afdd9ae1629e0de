"""Model jobs: train the alert forest, save it, score requests and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilant.config import job_dir
from vigilant.operators import forest
from vigilant.operators.throttle import throttle
from vigilant.plans import delivery_jobs, message_jobs
from vigilant.sources.tables import read_alert_table, read_prediction_requests

FEATURES = ("temperature", "z_score")
TREES = 100
CONTAMINATION = 0.05
SEED = 42


def model_dir(spark: SparkSession, tables_dir: str) -> str:
    return job_dir(spark, "alert_forest", tables_dir, features=FEATURES, trees=TREES,
                   contamination=CONTAMINATION, seed=SEED)


def train_and_save(spark: SparkSession, tables_dir: str) -> forest.ForestModel:
    """Train on the stored alerts' two features and save the model."""
    alerts = read_alert_table(spark, tables_dir, ["id", *FEATURES])
    model = forest.fit_isolation_forest(alerts, FEATURES, TREES, CONTAMINATION, SEED)
    model.save(spark, model_dir(spark, tables_dir))
    return model


def train_alert_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the forest; one row per training row with its score and verdict."""
    model = train_and_save(spark, tables_dir)
    train = forest.training_rows(read_alert_table(spark, tables_dir, ["id", *FEATURES]), FEATURES)
    return forest.score_frame(train, model).select("id", "anomaly_score", "anomaly")


def forest_score_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training row count, the approximate 95th-percentile threshold and the flagged share."""
    model = train_and_save(spark, tables_dir)
    train = forest.training_rows(read_alert_table(spark, tables_dir, ["id", *FEATURES]), FEATURES)
    scored = forest.score_frame(train, model)
    return scored.agg(F.count(F.lit(1)).alias("training_rows"),
                      F.lit(model.threshold).alias("threshold"),
                      (F.count_if(F.col("anomaly")) / F.count(F.lit(1))).alias("flagged_share"))


def predict_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag each posted (temperature, z_score) pair with the saved forest.

    The forest is trained on the stored alerts and saved first, then loaded
    back as the prediction service would; a missing model fails the job.
    """
    train_and_save(spark, tables_dir)
    model = forest.ForestModel.load(spark, model_dir(spark, tables_dir))
    requests = read_prediction_requests(spark, tables_dir, ["request_id", *FEATURES])
    return forest.predict_anomaly(requests, model).select("request_id", "anomaly_score", "anomaly")


def gate_alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each decodable alert record with the forest, as the consumer's gate does."""
    model = train_and_save(spark, tables_dir)
    alerts = message_jobs.valid_alert_messages(spark, tables_dir)
    return forest.score_frame(alerts, model).select("msg_id", "anomaly_score", "anomaly")


def deliver_alerts_gated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery with the trained gate: only alerts the forest flags reach the
    throttle, the store and the outbox."""
    model = train_and_save(spark, tables_dir)
    return delivery_jobs.deliver_alerts(spark, tables_dir, forest.gate(model), None, "delivery_gated",
                                        model=model_dir(spark, tables_dir))


def model_gate_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per severity, those that pass the forest gate, and notifications sent
    without and with it.

    Alerts that pass are throttled a second time as a key of their own, so both
    runs take one pass.
    """
    scored = forest.score_frame(message_jobs.valid_alert_messages(spark, tables_dir), train_and_save(spark, tables_dir))
    runs = F.when(F.col("anomaly"), F.array(F.lit("open"), F.lit("gated"))).otherwise(F.array(F.lit("open")))
    alerts = (scored.select("msg_id", "sensor_id", "severity", "time", F.explode(runs).alias("gate"))
              .withColumn("run", F.concat_ws(" ", "gate", "sensor_id")).checkpoint(eager=True))
    sent = throttle(alerts, "run", "time", ["msg_id"], [delivery_jobs.COOLDOWN_S])
    marked = alerts.select("severity", "gate", F.lit(False).alias("sent")).unionByName(
        sent.select("severity", "gate", F.lit(True).alias("sent")))
    return marked.groupBy("severity").agg(*[
        F.count_if((F.col("gate") == gate) & (F.col("sent") == was_sent)).alias(name)
        for name, gate, was_sent in [("alerts", "open", False), ("passed", "gated", False),
                                     ("sent_open", "open", True), ("sent_gated", "gated", True)]])
