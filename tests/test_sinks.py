"""Idempotent sinks: reruns add nothing and nothing is deleted."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vigilant.plans import delivery_jobs
from vigilant.sources.sinks import append_batch, write_once, write_table


def test_write_once(spark, tmp_path):
    path = str(tmp_path / "t")
    assert write_once(spark.range(3), path) is True
    assert write_once(spark.range(5), path) is False
    assert write_table(spark.range(7), path).count() == 3
    partial = tmp_path / "partial"
    partial.mkdir()
    (partial / "part-0.parquet").write_bytes(b"made up for the test: an interrupted write")
    with pytest.raises(FileExistsError):
        write_once(spark.range(1), str(partial))
    assert (partial / "part-0.parquet").exists()


def test_retry_after_a_failed_write(spark, tmp_path):
    store = str(tmp_path / "store")
    assert append_batch(spark.range(2), store, 1)
    broken = spark.range(4).select(F.when(F.col("id") == 3, F.raise_error(F.lit("made up for the test")))
                                   .otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        append_batch(broken, store, 2)
    assert spark.read.parquet(store).count() == 2
    assert append_batch(spark.range(4), store, 2)
    assert spark.read.parquet(store).count() == 6


def test_deliveries_share_one_store(spark, sf001, sf01, tmp_path):
    out = str(tmp_path / "delivery")
    first = delivery_jobs.deliver_alerts_open_gate(spark, sf01, out).collect()
    second = delivery_jobs.deliver_alerts_open_gate(spark, sf001, out).collect()
    assert min(r.id for r in second) > max(r.id for r in first)
    assert spark.read.parquet(f"{out}/sensor_alerts").count() == len(first) + len(second)


def test_append_batch_twice(spark, tmp_path):
    path = str(tmp_path / "store")
    assert append_batch(spark.range(2), path, 7) is True
    assert append_batch(spark.range(2), path, 7) is False
    assert spark.read.parquet(path).count() == 2


def test_delivery_rerun_adds_nothing(spark, sf01, tmp_path):
    out = str(tmp_path / "delivery")
    first = delivery_jobs.deliver_alerts_open_gate(spark, sf01, out).collect()
    second = delivery_jobs.deliver_alerts_open_gate(spark, sf01, out).collect()
    assert sorted(r.id for r in first) == sorted(r.id for r in second)
    assert spark.read.parquet(os.path.join(out, "sensor_alerts")).count() == len(first)
    stored_max = spark.read.parquet(f"{sf01}/sensor_alerts.parquet").agg({"id": "max"}).first()[0]
    assert min(r.id for r in first) == stored_max + 1
