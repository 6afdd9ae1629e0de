"""How long alerts take from reading to topic, as figures that add up over time.

Each hour's delays are held as a KLL sketch of a few kilobytes.  Sketches merge,
so the figures of a day or a month come from its hours without the alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.functions.timecols import window_start

#: Size of a sketch: percentiles are then off by about a thousandth of the alerts.
SKETCH_SIZE = 4096
SHARES = {"p50_delay_s": 0.50, "p95_delay_s": 0.95, "p99_delay_s": 0.99}


def delay_sketches(alerts: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """Number of alerts, largest delay and a sketch of all delays per span of
    ``published_at``.  Negative delays come from devices whose clock runs ahead;
    alerts without either time are left out."""
    delay = (F.unix_micros("published_at") - F.unix_micros("time")) / 1e6
    return (alerts.select(window_start(F.col("published_at"), span_seconds).alias("span_start"), delay.alias("delay"))
            .filter("span_start is not null and delay is not null")
            .groupBy("span_start").agg(F.count(F.lit(1)).alias("alerts"), F.max("delay").alias("max_delay_s"),
                                       F.kll_sketch_agg_double("delay", F.lit(SKETCH_SIZE)).alias("delays")))


def merge_delays(sketches: DataFrame, span_seconds: int) -> DataFrame:
    """Sketches of short spans as those of longer ones."""
    return (sketches.groupBy(window_start(F.col("span_start"), span_seconds).alias("span_start"))
            .agg(F.sum("alerts").alias("alerts"), F.max("max_delay_s").alias("max_delay_s"),
                 F.kll_merge_agg_double("delays", F.lit(SKETCH_SIZE)).alias("delays")))


def delay_figures(sketches: DataFrame) -> DataFrame:
    """Median, tail and largest delay of each span."""
    return sketches.select("span_start", "alerts", *[
        F.kll_sketch_get_quantile_double("delays", F.lit(share)).alias(name) for name, share in SHARES.items()],
        "max_delay_s")
