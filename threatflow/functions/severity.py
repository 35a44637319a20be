"""Severity levels and their ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, element_at, lit, when

# Ordered from lowest to highest severity.
SEVERITIES = ("none", "low", "medium", "high", "critical")


def classify_severity(**conditions: Column) -> Column:
    """Return the highest severity whose condition is true, else ``none``. Null counts as false."""
    severity = lit(SEVERITIES[0])
    for level in sorted(conditions, key=SEVERITIES.index):
        severity = when(conditions[level], level).otherwise(severity)
    return severity


def severity_rank(severity_col: str) -> Column:
    """Map a severity to an ascending integer rank, so ``max`` selects the most severe."""
    return array_position(lit(list(SEVERITIES)), col(severity_col)).cast("int")


def severity_name(rank: Column) -> Column:
    """Map a rank back to its severity name; the inverse of :func:`severity_rank`."""
    return element_at(lit(list(SEVERITIES)), rank)
