"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earliest and latest whole second Spark timestamps can hold (years 1 to 9999).
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def duration_seconds(duration) -> int:
    """Accept 30, "30", "30 seconds", "1 minute", "1 hour"."""
    if isinstance(duration, (int, float)):
        return int(duration)
    text = str(duration).strip().lower()
    parts = text.split()
    if len(parts) == 1:
        return int(parts[0])
    amount, unit = float(parts[0]), parts[1].rstrip("s")
    scale = {"second": 1, "sec": 1, "minute": 60, "min": 60, "hour": 3600, "day": 86400}[unit]
    return int(amount * scale)


def window_start(time: Column, size_seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``time``."""
    us = F.unix_micros(time)
    size_us = F.lit(int(size_seconds) * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, size_us))


def shift_seconds(time: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + F.lit(int(seconds) * 1_000_000))


def is_window_boundary(time: Column, size_seconds: int) -> Column:
    return F.pmod(F.unix_micros(time), F.lit(int(size_seconds) * 1_000_000)) == 0


def utc_text(time: Column, pattern: str) -> Column:
    """Format an instant as UTC wall-clock text, whatever the session zone."""
    wall = F.timestamp_add("MICROSECOND", F.unix_micros(time),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(wall, pattern)


def epoch_to_time(seconds: Column) -> Column:
    """Epoch seconds (double) to a timestamp, fraction dropped toward -inf.

    NULL for NULL, NaN, infinities and values outside years 1 to 9999, so a
    bad device clock can never fail the job.
    """
    whole = F.floor(seconds)
    ok = (~F.isnan(seconds) & (whole >= F.lit(MIN_EPOCH_SECONDS))
          & (whole <= F.lit(MAX_EPOCH_SECONDS)))
    return F.when(ok, F.timestamp_seconds(whole.cast("long")))
