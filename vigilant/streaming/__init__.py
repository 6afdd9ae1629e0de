"""Structured Streaming jobs: bridge, reading store, scoring, aggregates,
anomalies and alert delivery.  Sources are Kafka topics in production and
folders of Parquet files offline; every query has a checkpoint and every sink
is either Spark's exactly-once file sink or a batch-id keyed folder."""
