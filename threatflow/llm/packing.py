"""Serialise numeric arrays to binary values, which Spark moves without per-element processing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

from threatflow.llm.words import utf8_bytes


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of values and the row offsets into it."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    data, byte_offsets = utf8_bytes(array)
    values = np.frombuffer(data, dtype)
    return values, byte_offsets // values.itemsize
