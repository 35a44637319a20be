"""Quality filtering with two heuristic rules and boosted trees over per-document statistics."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from threatflow.llm.arrays import row_sums, sorted_distinct
from threatflow.llm.batches import with_arrow_columns, sanitize_text
from threatflow.llm.boosting import BoostingParams, Forest, fit_forest
from threatflow.llm.samples import labelled_sample
from threatflow.llm.words import (
    WHITE_SPACE,
    Words,
    as_characters,
    code_points,
    byte_mask,
    split_words,
    utf8_bytes,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = "#*$%&|<>"

# Monotonic constraint per feature: increasing (1), decreasing (-1) or unconstrained (0). This keeps
# label noise from teaching the model that more symbols or repetition mean higher quality.
FEATURES: Mapping[str, int] = {
    "log_words": 0,
    "mean_word_length": 0,
    "words_per_line": 0,
    "short_word_share": 0,
    "distinct_word_share": 0,
    "letter_share": 1,
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "capital_share": -1,
    "digit_share": -1,
    "top_word_share": -1,
    "duplicate_line_share": -1,
    "repeat_share": -1,
}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPEAT_WINDOW_WORDS = 8


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    boosting_params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit boosted trees to ``labels.quality`` (1 is good) on at most ``max_rows`` documents.

    Features are computed on the executors, so no text is collected to the driver. Unless both
    classes are present, the model accepts every document.
    """
    sample = with_arrow_columns(
        labelled_sample(docs, labels, "quality", max_rows),
        ", ".join(f"{name} double" for name in FEATURES),
        document_statistics,
        sanitize_text(),
    )
    table = sample.select("doc_id", "label", *FEATURES).toArrow().sort_by("doc_id")
    features = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return fit_forest(
        features, table["label"].to_numpy(), list(FEATURES.values()), boosting_params
    )


def score_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Add statistics and a filter decision for each full ``text``, in one pass without a shuffle.

    - ``n_words``, ``word_chars``: words, split on ASCII whitespace, and the code points in them.
    - ``n_symbols``: characters in ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-word window that occurs more than once in the text.
    - ``base_failed``: fewer than ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` in repeats.
    - ``quality_score``: the predicted probability that the document is good.
    - ``kept``: whether it passes the base rules and scores at least ``min_score``.

    Null text is treated as empty: all counts are 0 and it fails. Duplicate rows are each scored.
    Existing columns with these names are overwritten, and all others are preserved. Empty input
    returns no rows.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        stats = document_statistics(texts)
        score = model.probabilities(np.column_stack([stats[name] for name in FEATURES]))
        base_failed = (stats["n_words"] < MIN_WORDS) | (
            100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
        )
        passes_filter = ~base_failed & (score >= min_score)
        return stats | {
            "base_failed": base_failed,
            "quality_score": score,
            "kept": passes_filter,
        }

    count_fields = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    schema = f"{count_fields}, base_failed boolean, quality_score double, kept boolean"
    return with_arrow_columns(docs, schema, score_batch, sanitize_text())


def document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the exact :func:`score_quality` counts and ``FEATURES`` values for each text."""
    words = split_words(texts)
    codepoints, offsets = code_points(words.vocabulary)
    characters = as_characters(codepoints)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return row_sums(word_values[words.ids], words.offsets)

    def count_chars(char_mask: np.ndarray) -> np.ndarray:
        return sum_per_text(row_sums(char_mask, offsets))

    n_words = words.counts
    word_chars = sum_per_text(np.diff(offsets))
    n_symbols = count_chars(np.isin(codepoints, list(map(ord, SYMBOLS))))
    n_letters = count_chars(np.strings.isalpha(characters))
    n_lines, n_distinct_lines = _count_lines(texts)

    # Assign a unique ID to each distinct (text, word) pair.
    pair_ids, pairs = pd.factorize(words.owners << 32 | words.ids)
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, pairs >> 32, np.bincount(pair_ids))
    n_repeat_words = row_sums(_in_repeated_window(words, pair_ids), words.offsets)

    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": n_repeat_words,
        "log_words": np.log1p(n_words),
        "mean_word_length": _safe_ratio(word_chars, n_words),
        "words_per_line": _safe_ratio(n_words, n_lines),
        "short_word_share": _safe_ratio(sum_per_text(np.diff(offsets) <= 3), n_words),
        "distinct_word_share": _safe_ratio(
            np.bincount(pairs >> 32, minlength=len(texts)), n_words
        ),
        "letter_share": _safe_ratio(n_letters, word_chars),
        "symbols_per_word": _safe_ratio(n_symbols, n_words),
        "exclamations_per_word": _safe_ratio(
            count_chars(codepoints == ord("!")), n_words
        ),
        "capital_share": _safe_ratio(
            count_chars(np.strings.isupper(characters)), n_letters
        ),
        "digit_share": _safe_ratio(
            count_chars(np.strings.isdigit(characters)), word_chars
        ),
        "top_word_share": _safe_ratio(top_word_count, n_words),
        "duplicate_line_share": _safe_ratio(n_lines - n_distinct_lines, n_lines),
        "repeat_share": _safe_ratio(n_repeat_words, n_words),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = split_words(texts, separators=b"\n")
    data, offsets = utf8_bytes(lines.vocabulary)
    has_word = (row_sums(~byte_mask(data, WHITE_SPACE), offsets) > 0)[lines.ids]
    distinct_pairs = sorted_distinct((lines.owners << 32 | lines.ids)[has_word])
    return row_sums(has_word, lines.offsets), np.bincount(
        distinct_pairs >> 32, minlength=len(texts)
    )


def _in_repeated_window(words: Words, pair_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in their text.

    Window IDs are built by prefix doubling: each is derived from the IDs of its two halves.
    """
    window_ids, width = pair_ids, 1
    while width < _REPEAT_WINDOW_WORDS:
        window_ids, _ = pd.factorize(window_ids[:-width] << 32 | window_ids[width:])
        width *= 2
    # Pair IDs are text-specific, so a window that crosses a text boundary is always unique.
    starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    coverage_deltas = np.zeros(len(words.ids) + 1, np.int64)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + _REPEAT_WINDOW_WORDS] -= 1
    return np.cumsum(coverage_deltas[:-1]) > 0
