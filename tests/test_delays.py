"""Delay figures against exact ranks, and their sums over longer spans."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta, timezone

from vigilant.operators import delays

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def test_a_days_figures_come_from_its_hours(spark):
    draw = random.Random(4)
    rows = []
    for _ in range(30_000):
        published = T0 + timedelta(seconds=draw.randrange(2 * 86400))
        rows.append((published, published - timedelta(milliseconds=int(draw.expovariate(0.0001)) - 900)))
    rows += [(T0, None), (None, T0)]
    hours = delays.delay_sketches(spark.createDataFrame(rows, "published_at timestamp, time timestamp"))
    for sketches, span in [(hours, 3600), (delays.merge_delays(hours, 86400), 86400)]:
        exact = {}
        for published, time in rows[:-2]:
            start = T0 + timedelta(seconds=(published - T0).total_seconds() // span * span)
            exact.setdefault(start.timestamp(), []).append((published - time).total_seconds())
        figures = delays.delay_figures(sketches).collect()
        assert len(figures) == len(exact)
        for row in figures:
            seconds = sorted(exact[row.span_start.timestamp()])
            assert (row.alerts, row.max_delay_s) == (len(seconds), seconds[-1])
            for name, share in delays.SHARES.items():
                slack = 0.005 * row.alerts + 1
                assert bisect_right(seconds, row[name]) >= share * row.alerts - slack
                assert bisect_left(seconds, row[name]) <= share * row.alerts + slack


def test_no_alerts(spark):
    empty = spark.createDataFrame([], "published_at timestamp, time timestamp")
    assert delays.delay_figures(delays.delay_sketches(empty)).collect() == []
