"""Helpers for array columns and generator expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)


def distinct_non_null(array_col: Column | str) -> Column:
    """Return the distinct non-null elements of a string array, treating a null array as empty."""
    return array_except(
        coalesce(array_col, array()), expr("array(CAST(NULL AS string))")
    )


def null_if_empty(array_col: Column) -> Column:
    return when(size(array_col) > 0, array_col)


def rows_of(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator expression that explodes each input row into one row per record.

    Each record maps output column names to columns or literals.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap columns in a generator so downstream filters and projections do not recompute them.

    Predicate pushdown inlines a projected expression into every pushed filter, which doubles the
    cost of a regular expression. Spark can also defer a projection until after an ``explode``, so
    an aggregate over an array is recomputed for each element. Neither applies to generator output.
    """
    return rows_of([columns])
