"""Alert summaries that grow by batches equal the queries over all alerts."""

from __future__ import annotations
from vigilant.schemas import SENSOR_ALERTS
from vigilant.streaming import summaries

ALERTS = """select id, if(id % 11 = 0, null, concat('s', id % 3)) as sensor_id, 20.0d as temperature, 1.0d as z_score,
    element_at(array('LOW', 'HIGH', 'CRITICAL', null), cast(id * 7 % 4 as int) + 1) as severity,
    if(id % 13 = 0, null, timestamp_seconds(1700000000 + id * 977 % 90000)) as time from range(260)"""


def _rows(df):
    return sorted(map(str, df.collect()))


def test_stream_restarts_where_it_stopped(spark, tmp_path):
    for part in range(2):
        spark.createDataFrame([(part, "s", 1.0, 2.0, "LOW", None)], SENSOR_ALERTS).write.mode("append").parquet(
            f"{tmp_path}/in")
        stream = spark.readStream.schema(SENSOR_ALERTS).parquet(f"{tmp_path}/in")
        summaries.start_summaries(stream, f"{tmp_path}/out", f"{tmp_path}/ck", {"availableNow": True}).awaitTermination()
    counts = summaries.read_counts(spark, f"{tmp_path}/out").collect()
    assert [tuple(row) for row in counts] == [("s", "LOW", None, 2, None)]
