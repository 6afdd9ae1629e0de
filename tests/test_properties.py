"""Properties: grading is monotone, and results do not depend on partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from vigilant.functions.severity import severity_of
from vigilant.operators import scoring
from vigilant.sources.tables import read_readings

ORDER = {"NORMAL": 0, "LOW": 1, "MEDIUM": 2, "HIGH": 3, "CRITICAL": 4}


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=True, width=64), min_size=2, max_size=40))
def test_larger_abs_z_never_lowers_severity(spark, zs):
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    graded = sorted(((abs(r.z), ORDER[r.s]) for r in df.select("z", severity_of(df.z).alias("s")).collect()))
    ranks = [g for _, g in graded]
    assert ranks == sorted(ranks)


def test_partitioning_does_not_change_scores(spark, sf001):
    readings = read_readings(spark, sf001, ["reading_id", "sensor_id", "time", "temperature"])
    key = lambda r: (r.reading_id, r.window_start, r.severity,
                     None if r.z_score is None else round(r.z_score, 9))
    base = sorted(map(key, scoring.score_readings(readings).collect()), key=str)
    for n in (1, 7, 23):
        shuffled = readings.repartition(n)
        assert sorted(map(key, scoring.score_readings(shuffled).collect()), key=str) == base
        assert sorted(map(key, scoring.score_readings(shuffled, single_pass=True).collect()),
                      key=str) == base
