"""Deterministic holdout split and sampling of training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, pmod, xxhash64

from threatflow.session import materialize


def is_held_out() -> Column:
    """Flag rows in the 25% holdout set, where the CRC32 of ``doc_id`` as a string, mod 4, is 2."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Deterministically sample the ``max_rows`` rows with the lowest hashes of ``key_col``."""
    uniform_hash = pmod(xxhash64(key_col), 1 << 53) / float(1 << 53)
    # Prefilter rows with a negligible chance of selection, so tasks don't each send ``max_rows``.
    is_candidate = uniform_hash <= (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(is_candidate).orderBy(uniform_hash, key_col).limit(max_rows)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents as ``doc_id``, ``text`` and boolean ``label``.

    ``max_rows`` also bounds the broadcast size. Null IDs, null labels and IDs with conflicting
    labels are ignored. An ID with multiple rows uses its maximum text. Rows are deduplicated by
    text and label, so that a heavily duplicated document cannot dominate a model.
    """
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(F.min(label_col).alias("lowest"), F.max(label_col).alias("highest"))
        .filter("lowest = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", col("highest").cast("boolean").alias("label"))
    )
    return (
        docs.select("doc_id", "text")
        .join(
            broadcast(bounded_sample(materialize(valid_labels), "doc_id", max_rows)),
            "doc_id",
        )
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("label", "text")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "label", "text")
    )
