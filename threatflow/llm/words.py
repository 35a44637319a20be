"""Vectorized word and character tokenization that avoids creating a Python object per token."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threatflow.llm.arrays import lengths_to_offsets, lengths_to_row_indices

WHITE_SPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order.

    Attributes:
        vocabulary: the distinct words. Expensive operations run once per entry, and their results
            are looked up by ``ids``.
        ids: the index of each word in ``vocabulary``.
        owners: the row index of the text that each word belongs to.
        offsets: the index of each text's first word, followed by the total word count.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split each text into non-empty words delimited by any of the ASCII ``separators``."""
    data, byte_offsets = utf8_bytes(texts)
    is_word_byte = ~byte_mask(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    encoded = pa.LargeStringArray.from_buffers(
        len(starts),
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data.translate(None, separators)),
    ).dictionary_encode()
    offsets = np.searchsorted(starts, byte_offsets)
    ids = encoded.indices.to_numpy().astype(np.int64)
    return Words(
        encoded.dictionary.cast(pa.string()),
        ids,
        lengths_to_row_indices(np.diff(offsets)),
        offsets,
    )


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Texts must be non-null."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    list_array = pa.LargeListArray.from_arrays(
        [0, len(texts)], texts.cast(pa.large_binary())
    )
    return (
        pc.binary_join(list_array, pa.scalar(b"", pa.large_binary()))[0].as_py(),
        offsets,
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets. Texts must be non-null."""
    data, _ = utf8_bytes(texts)
    codepoints = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    return codepoints, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def byte_mask(data: bytes, target_bytes: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in target_bytes for byte in range(256))), bool
    )


def as_characters(codepoints: np.ndarray) -> np.ndarray:
    """View code points as single-character strings, for use with ``np.strings`` predicates."""
    return codepoints.view("<U1")
