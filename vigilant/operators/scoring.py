"""Window statistics, interval join, z-scores and severities.

A reading is scored against the mean and sample standard deviation of its
sensor's epoch-aligned tumbling window.  Readings join windows with
``start <= time <= end``, closed at both ends, so a reading
exactly on a boundary is also scored against the previous window when that
window holds readings of the sensor.

Plan shape: the statistics are one hash aggregate on (sensor_id,
window_start) with a map-side partial step; the interval join becomes an
equi-join on the same two keys after each reading lists its one or two
candidate window starts, so the aggregate's output partitioning is reused
and only the readings are shuffled.  A one-shuffle form with window
aggregates serves inputs that should be evaluated once.  Windows split even
the busiest sensor into small groups, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilant.functions.severity import DEFAULT_THRESHOLDS, severity_of
from vigilant.functions.timecols import (duration_seconds, is_window_boundary, shift_seconds,
                                         window_start)
from vigilant.schemas import SCORED_COLUMNS


#: Readings of windows this long or longer are joined in one slice for each such span.
SLICE_SECONDS = 150


def scorable(readings: DataFrame, time_col: str = "time", key_col: str = "sensor_id") -> DataFrame:
    """Readings that can be placed in a window: non-NULL time and sensor."""
    return readings.filter(F.col(time_col).isNotNull() & F.col(key_col).isNotNull())


def window_stats(readings: DataFrame, size="30 seconds", time_col: str = "time",
                 key_col: str = "sensor_id", value_col: str = "temperature") -> DataFrame:
    """Mean and sample standard deviation of ``value_col`` per key and tumbling window.

    Returns (sensor_id, window_start, window_end, mean_temp, stddev_temp).
    NULL values are ignored; stddev is NULL below two values and exactly 0
    when all values are equal (merged partial aggregates can otherwise leave
    a tiny non-zero residue that grades a constant window CRITICAL).  A NaN
    among the values makes both statistics NaN.
    """
    size_s = duration_seconds(size)
    value = F.col(value_col)
    grouped = (scorable(readings, time_col, key_col)
               .select(F.col(key_col).alias("sensor_id"),
                       window_start(F.col(time_col), size_s).alias("window_start"),
                       value.alias("_v"))
               .groupBy("sensor_id", "window_start")
               .agg(F.count("_v").alias("_n"), F.avg("_v").alias("_mean"),
                    F.stddev_samp("_v").alias("_sd"), F.min("_v").alias("_lo"),
                    F.max("_v").alias("_hi")))
    constant = (F.col("_lo") == F.col("_hi")) & ~F.isnan(F.col("_hi"))
    return grouped.select(
        "sensor_id", "window_start",
        shift_seconds(F.col("window_start"), size_s).alias("window_end"),
        F.when(constant, F.col("_lo")).otherwise(F.col("_mean")).alias("mean_temp"),
        F.when((F.col("_n") >= 2) & constant, F.lit(0.0)).otherwise(F.col("_sd")).alias("stddev_temp"),
    )


def attach_window_stats(readings: DataFrame, stats: DataFrame, size="30 seconds",
                        closed_end: bool = True, time_col: str = "time",
                        key_col: str = "sensor_id") -> DataFrame:
    """Join each reading to the windows with start <= time <= end (or < end).

    Every reading gets its own window; with ``closed_end`` a reading exactly
    on a boundary also gets the previous window, if the sensor has one.
    Adds window_start, mean_temp and stddev_temp; other columns pass through.
    """
    size_s = duration_seconds(size)
    own = window_start(F.col(time_col), size_s)
    if closed_end:
        starts = F.when(is_window_boundary(F.col(time_col), size_s),
                        F.array(own, shift_seconds(own, -size_s))).otherwise(F.array(own))
    else:
        starts = F.array(own)
    candidates = scorable(readings, time_col, key_col).withColumn("window_start", F.explode(starts))
    stats = stats.select(F.col("sensor_id").alias(key_col), "window_start", "mean_temp", "stddev_temp")
    slices = size_s // SLICE_SECONDS
    if slices < 2:
        return candidates.join(stats, [key_col, "window_start"], "inner")
    # A busy sensor's long window would be one task; its few statistics are repeated instead.
    candidates = candidates.withColumn("_slice", F.pmod(F.unix_seconds(time_col), F.lit(slices)))
    stats = stats.withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
    return candidates.join(stats, [key_col, "window_start", "_slice"], "inner").drop("_slice")


def zscore(value: Column, mean: Column, stddev: Column) -> Column:
    """(value - mean) / stddev; 0 when stddev is NULL or 0, so one reading or a
    constant window is never an anomaly."""
    return F.when(stddev.isNull() | (stddev == 0), F.lit(0.0)).otherwise((value - mean) / stddev)


def with_zscore(df: DataFrame, value_col: str = "temperature") -> DataFrame:
    return df.withColumn("z_score", zscore(F.col(value_col), F.col("mean_temp"), F.col("stddev_temp")))


def with_severity(df: DataFrame, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    return df.withColumn("severity", severity_of(F.col("z_score"), thresholds))


def windowed_in_place(readings: DataFrame, size="30 seconds", closed_end: bool = True) -> DataFrame:
    """Readings with the statistics of each window they are scored against, in one shuffle.

    Each reading lists its candidate windows (its own; with ``closed_end``
    also the previous one when it sits exactly on a boundary), then window
    aggregates over (sensor_id, window_start) compute the statistics from
    the window's own readings only.  Windows without a reading of their own
    are dropped.  Unlike an aggregate joined back to the readings, the input
    is read and shuffled once, which also evaluates any upstream UDF once.
    """
    size_s = duration_seconds(size)
    base = scorable(readings)
    own = window_start(F.col("time"), size_s)
    mine = F.struct(own.alias("start"), F.lit(True).alias("own"))
    if closed_end:
        before = F.struct(shift_seconds(own, -size_s).alias("start"), F.lit(False).alias("own"))
        choices = F.when(is_window_boundary(F.col("time"), size_s), F.array(mine, before)) \
                   .otherwise(F.array(mine))
    else:
        choices = F.array(mine)
    exploded = base.withColumn("_c", F.explode(choices)).select(
        "*", F.col("_c.start").alias("window_start"), F.col("_c.own").alias("_own")).drop("_c")
    w = Window.partitionBy("sensor_id", "window_start")
    v = F.when(F.col("_own"), F.col("temperature"))
    stats = exploded.select(
        "*", F.count(F.when(F.col("_own"), 1)).over(w).alias("_owners"),
        F.count(v).over(w).alias("_n"), F.avg(v).over(w).alias("_mean"),
        F.stddev_samp(v).over(w).alias("_sd"), F.min(v).over(w).alias("_lo"),
        F.max(v).over(w).alias("_hi"))
    constant = (F.col("_lo") == F.col("_hi")) & ~F.isnan(F.col("_hi"))
    return (stats.filter(F.col("_owners") > 0)
            .withColumn("mean_temp", F.when(constant, F.col("_lo")).otherwise(F.col("_mean")))
            .withColumn("stddev_temp", F.when((F.col("_n") >= 2) & constant, F.lit(0.0))
                        .otherwise(F.col("_sd")))
            .drop("_own", "_owners", "_n", "_mean", "_sd", "_lo", "_hi"))


def score_readings(readings: DataFrame, size="30 seconds", closed_end: bool = True,
                   thresholds=DEFAULT_THRESHOLDS, stats_from: DataFrame | None = None,
                   single_pass: bool = False) -> DataFrame:
    """Score readings against their window statistics and grade them.

    ``readings`` needs reading_id, time, sensor_id and temperature.  The
    statistics come from ``stats_from`` when given (for instance all stored
    readings when only some are rescored), else from ``readings`` itself.

    By default the statistics are an aggregate joined back on (sensor_id,
    window_start): adaptive execution broadcasts them when they are small
    and otherwise reuses the aggregate's partitioning for a sort-merge join.
    That reads the input twice, so ``single_pass`` scores with window
    aggregates instead (``windowed_in_place``) - for inputs that are costly
    to evaluate, such as messages judged in Python.
    """
    base = readings.select("reading_id", "sensor_id", "time", "temperature")
    if single_pass and stats_from is None:
        joined = windowed_in_place(base, size, closed_end)
    else:
        stats = window_stats(stats_from if stats_from is not None else base, size)
        joined = attach_window_stats(base, stats, size, closed_end)
    return with_severity(with_zscore(joined), thresholds).select(*SCORED_COLUMNS)


def alert_candidates(scored: DataFrame) -> DataFrame:
    """Scored rows whose severity is not NORMAL: what the scoring job publishes."""
    return scored.filter(F.col("severity") != "NORMAL")


def zscore_anomalies(scored: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Rows with absolute z strictly above ``threshold``; NaN counts as above."""
    return scored.filter(F.abs(F.col("z_score")) > F.lit(float(threshold)))


def severity_breakdown(scored: DataFrame) -> DataFrame:
    return scored.groupBy("severity").agg(F.count(F.lit(1)).alias("scored_count"))


def constant_windows(readings: DataFrame, size="30 seconds", min_readings: int = 5) -> DataFrame:
    """Windows where a sensor repeated one temperature: a stuck device.

    One row per (sensor_id, window_start) with at least ``min_readings``
    non-NULL temperatures, all equal and not NaN; ``readings`` counts them
    and ``temperature`` is the repeated value.  Constant windows are also
    the ones scoring treats as NORMAL (stddev 0), so this lists the sensors
    whose spikes the detector cannot see.
    """
    size_s = duration_seconds(size)
    grouped = (scorable(readings)
               .select("sensor_id", window_start(F.col("time"), size_s).alias("window_start"),
                       F.col("temperature"))
               .groupBy("sensor_id", "window_start")
               .agg(F.count("temperature").alias("readings"), F.min("temperature").alias("_lo"),
                    F.max("temperature").alias("_hi")))
    return (grouped.filter((F.col("readings") >= min_readings) & (F.col("_lo") == F.col("_hi"))
                           & ~F.isnan(F.col("_hi")))
            .select("sensor_id", "window_start", "readings", F.col("_lo").alias("temperature")))


def sensor_series(stats: DataFrame, sensor_id: str | None = None, start=None, end=None) -> DataFrame:
    """Mean temperature series of one sensor over [start, end), for charts."""
    out = stats
    if sensor_id is not None:
        out = out.filter(F.col("sensor_id") == F.lit(sensor_id))
    if start is not None:
        out = out.filter(F.col("window_start") >= F.lit(start).cast("timestamp"))
    if end is not None:
        out = out.filter(F.col("window_start") < F.lit(end).cast("timestamp"))
    return out.select("sensor_id", "window_start", "mean_temp")
