"""vigilant: sensor telemetry anomaly detection and alerting on Apache Spark.

The package turns raw device messages into stored readings, scores each
reading against per-sensor tumbling-window statistics, grades it into
severities, confirms alerts with an Isolation Forest, throttles repeats per
sensor and answers the queries a dashboard and an API need.  Every operator
is a DataFrame -> DataFrame function, so the same code serves batch jobs and
Structured Streaming queries.

Layout:
    sources/    table and stream readers, idempotent sinks
    functions/  column expressions (severity, time, text, JSON judging)
    operators/  the pipeline operators (scoring, messages, throttle, forest,
                alert queries, reading maintenance, ordered scans)
    plans/      named batch jobs taking (spark, tables_dir)
    streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
