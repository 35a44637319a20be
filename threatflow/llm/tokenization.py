"""SentencePiece encoding (with seeded BPE-dropout) and decoding of DataFrame columns."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from threatflow.llm.arrays import mix64
from threatflow.llm.batches import with_arrow_columns, sanitize_text
from threatflow.llm.pieces import Vocabulary

# Merging accesses its arrays randomly, so it is fastest when they fit in the CPU cache.
_SLICE_BYTES = 1 << 19


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = 0.1,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
    vary_copies: bool = False,
) -> DataFrame:
    """Tokenize each full ``text`` into ``token_ids`` and ``n_tokens`` in one pass, with no shuffle.

    Each candidate merge is dropped with probability ``dropout``. At 0 the ids match
    SentencePiece's, and at 1 they are single characters. Dropout depends only on ``seed`` and the
    row's ``key`` columns, so reruns and task retries are deterministic; use a new seed for each
    epoch. ``round_trip`` reports whether the ids decode back to the text, which should always
    hold. With ``vary_copies``, dropout also depends on the number of immediately preceding rows in
    the partition with the same key. Mixing leaves copies of a document adjacent, so this
    tokenizes them differently without a shuffle.

    Null text is treated as empty and has no tokens. Null keys are treated like any other key, and
    duplicate rows get identical ids. Existing columns with the three output names are overwritten,
    and all others are preserved. Empty input returns an empty result.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")

    previous_key, copy_index = None, 0

    def salt_duplicate_keys(keys: np.ndarray) -> np.ndarray:
        nonlocal previous_key, copy_index
        copy_indices = np.zeros(len(keys), np.uint64)
        for row, current_key in enumerate(keys.tolist()):
            previous_key, copy_index = current_key, (
                copy_index + 1 if current_key == previous_key else 0
            )
            copy_indices[row] = copy_index
        return keys ^ mix64(copy_indices).view(np.int64)

    def encode(texts: pa.Array, keys: pa.Array) -> dict[str, Any]:
        row_seeds = (
            salt_duplicate_keys(keys.to_numpy()) if vary_copies else keys.to_numpy()
        )
        ids = vocabulary.encode(texts, row_seeds, dropout)
        return {
            "token_ids": ids,
            "n_tokens": pc.list_value_length(ids),
            "round_trip": pc.equal(vocabulary.decode(ids), texts),
        }

    return with_arrow_columns(
        docs,
        "token_ids array<int>, n_tokens long, round_trip boolean",
        encode,
        sanitize_text(),
        xxhash64(lit(seed), *key),
        slice_bytes=_SLICE_BYTES,
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into ``text``, regardless of how it was segmented.

    A null array decodes to null, and control pieces decode to the empty string. Null or
    out-of-vocabulary ids and invalid UTF-8 bytes become U+FFFD. All other columns are preserved.
    """
    return with_arrow_columns(
        df,
        "text string",
        lambda ids: {"text": vocabulary.decode(ids)},
        col("token_ids"),
    )
