"""Repaired window statistics equal those over all readings."""

from __future__ import annotations

from tests.oracle import normalize
from vigilant.operators.aggregates import read_aggregates, repair_aggregates
from vigilant.operators.scoring import window_stats
from vigilant.plans import reading_jobs
from vigilant.sources.tables import read_readings


def test_repair_makes_the_table_whole(spark, sf001, tmp_path):
    folder = str(tmp_path / "aggregates")
    readings = read_readings(spark, sf001)
    late = reading_jobs.late_readings(spark, sf001).checkpoint(eager=True)
    window_stats(readings.join(late, "reading_id", "left_anti")).write.parquet(f"{folder}/streamed")
    columns = ["sensor_id", "window_start", "window_end", "mean_temp", "stddev_temp"]
    want = normalize(window_stats(readings).select(*columns).collect())
    assert normalize(read_aggregates(spark, folder).select(*columns).collect()) != want

    report = repair_aggregates(readings, late, folder, 1).collect()
    assert sum(r.late_count for r in report) == late.filter("sensor_id is not null").count() > 0
    assert any(r.old_mean_temp is None for r in report) and any(r.old_mean_temp is not None for r in report)
    assert normalize(read_aggregates(spark, folder).select(*columns).collect()) == want
    for repair in (1, 2):  # done again, and once more as a later repair
        repair_aggregates(readings, late, folder, repair)
        assert normalize(read_aggregates(spark, folder).select(*columns).collect()) == want
