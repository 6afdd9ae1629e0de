"""Batch readers for the pipeline's tables.

Each table lives as Parquet (one file or a folder of files) named after the
table inside a tables folder.  Readers select only the columns a job needs so
the scan's ReadSchema stays narrow, and leave filters to Catalyst, which
pushes them into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vigilant.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table with its fixed schema, optionally pruned to ``columns``."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_readings(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings", columns)


def read_messages(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_messages", columns)


def read_alert_messages(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "alert_messages", columns)


def read_alert_table(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """Stored alerts: all six columns for queries, two features for training."""
    return read_table(spark, tables_dir, "sensor_alerts", columns)


def read_prediction_requests(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_requests", columns)
