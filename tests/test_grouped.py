"""group_map equals a plain per-group computation, including groups split across batches."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import types as T

from vigilant.operators.grouped import group_map, map_whole_groups


def test_group_map_sums(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [(i % 5, i, float(i)) for i in range(200)]
        df = spark.createDataFrame(rows, "k long, o long, v double")

        def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
            assert pdf["o"].is_monotonic_increasing
            return pd.DataFrame({"k": [pdf["k"].iat[0]], "n": [len(pdf)], "s": [pdf["v"].sum()]})

        schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType()),
                               T.StructField("s", T.DoubleType())])
        out = group_map(df, ["k"], ["o"], per_group, schema, partitions=3).collect()
        got = {r.k: (r.n, r.s) for r in out}
        assert got == {k: (40, float(sum(i for i in range(200) if i % 5 == k))) for k in range(5)}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_whole_groups_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        rows = [(group, i) for group in range(9) for i in range(group * 3 % 13 + 1)]

        def sizes(frame, starts, ends):
            assert frame["i"].tolist() == (np.arange(len(frame)) - starts).tolist()
            return frame.assign(size=ends - starts)

        df = spark.createDataFrame(rows, "k long, i long")
        out = map_whole_groups(df, ["k"], ["i"], ["i"], sizes, "k long, i long, size long").collect()
        assert sorted(map(tuple, out)) == [(k, i, k * 3 % 13 + 1) for k, i in rows]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
