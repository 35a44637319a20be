"""Apply vectorized Python functions to a DataFrame in Arrow batch slices of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Keep slices small: intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 2 << 20


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, filling nulls with an empty string and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def iter_batch_slices(
    values: pa.Array, target_size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield contiguous slices of about ``target_size`` bytes or list elements. Rows are not split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
    )


def with_arrow_columns(
    df: DataFrame,
    schema_ddl: str,
    batch_fn: Callable[..., Mapping[str, Any]],
    *input_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns declared in ``schema_ddl``, preserving all other columns.

    ``batch_fn`` receives one Arrow array per input column, sliced by the size of the first, and
    returns a mapping of output column names to values. Only the input columns are sent to Python,
    and no shuffle is required.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = []
        for batch_slice in iter_batch_slices(columns[0], slice_bytes):
            outputs = batch_fn(*(column[batch_slice] for column in columns))
            arrays = [
                pa.array(outputs[field.name], field.type) for field in arrow_fields
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(chunks)

    # Spark would inline a deterministic UDF into a downstream filter and evaluate it twice.
    batch_udf = arrow_udf(process_batch, schema).asNondeterministic()
    result_col = unique_column_name(df, "result")
    return (
        df.withColumn(result_col, batch_udf(*input_cols))
        .withColumns({name: col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )
