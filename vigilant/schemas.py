"""Fixed schemas of the pipeline's tables and messages.  Nothing is inferred."""

from pyspark.sql import types as T

# Raw device message as the broker delivers it.
SENSOR_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# The reading a device sends, as the bridge forwards it.
WIRE_READING = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("timestamp", T.DoubleType()),
])

# The stored raw readings table.
SENSOR_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("arrived_at", T.TimestampType()),
])

# Records on the alerts topic.
ALERT_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Alerts the consumer stored.
SENSOR_ALERTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
    T.StructField("severity", T.StringType()),
    T.StructField("time", T.TimestampType()),
])

PREDICTION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
])

# Columns every scored reading carries, in output order.
SCORED_COLUMNS = ["reading_id", "sensor_id", "time", "temperature", "window_start",
                  "mean_temp", "stddev_temp", "z_score", "severity"]

# The five fields of an alert message, in their wire order.
ALERT_FIELDS = ["sensor_id", "temperature", "z_score", "severity", "time"]

TABLE_SCHEMAS = {
    "sensor_messages": SENSOR_MESSAGES,
    "sensor_readings": SENSOR_READINGS,
    "alert_messages": ALERT_MESSAGES,
    "sensor_alerts": SENSOR_ALERTS,
    "prediction_requests": PREDICTION_REQUESTS,
}
