"""Severity grading and ranking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert severities from least to most severe; NORMAL is not an alert.
SEVERITIES = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]

# Absolute z-score a reading must exceed (strictly) for each severity.
DEFAULT_THRESHOLDS = (0.5, 0.8, 1.2, 1.5)


def severity_of(z: Column, thresholds=DEFAULT_THRESHOLDS) -> Column:
    """Grade a z-score: strictly above the CRITICAL, HIGH, MEDIUM, LOW bound.

    NULL grades NORMAL.  NaN grades CRITICAL, since Spark orders NaN above
    every number.
    """
    low, medium, high, critical = thresholds
    a = F.abs(z)
    return (F.when(a > critical, "CRITICAL").when(a > high, "HIGH")
            .when(a > medium, "MEDIUM").when(a > low, "LOW").otherwise("NORMAL"))


def severity_rank(severity: Column) -> Column:
    """LOW=1 .. CRITICAL=4; NULL for anything else (case matters)."""
    return (F.when(severity == "LOW", 1).when(severity == "MEDIUM", 2)
            .when(severity == "HIGH", 3).when(severity == "CRITICAL", 4)
            .cast("int"))
