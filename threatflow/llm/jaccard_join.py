"""Exact Jaccard similarity self-join on word shingles, using token-combination prefix filtering.

1. Distinct texts are hash-partitioned into blocks of a few megabytes.
2. Each block sends every distinct shingle once to the bucket that counts it, and receives its
   frequency level. Even a shingle found in a third of all texts costs only one entry per block.
3. The levels determine each text's prefix signatures. Most texts have too many unique shingles to
   match any other, and are pruned at this stage.
4. As the corpus grows, more texts share a rare signature by chance. These false positives are
   filtered out by set size and a small sketch before their shingle sets are shuffled.
5. The remaining texts that share a signature are bundled and verified. Bundles of any size are
   split into tasks of bounded size, which return spanning edges instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    lit,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
)

from threatflow.llm.arrays import row_sums
from threatflow.llm.batches import sanitize_text, unique_column_name
from threatflow.llm.bundles import counted_links, find_spanning_edges
from threatflow.llm.linking import label_components
from threatflow.llm.packing import pack, unpack
from threatflow.llm.shingles import (
    PrefixFilter,
    frequency_levels,
    parity_sketch,
    build_shingle_sets,
)
from threatflow.operators.skew import skew_join
from threatflow.session import materialize, get_task_count, materialize_iteration

BLOCK_BYTES = 6 << 20
TILE_SHINGLES = 1 << 19

# Per-row overhead, in addition to the text, used when sizing blocks.
_ROW_BYTES = 64


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_bytes: int = BLOCK_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``text_key`` (a digest).

    Two documents are linked if the Jaccard similarity of their shingle sets is greater than or
    equal to ``threshold``. The component id is the smallest ``doc_id`` in the connected component.
    Text is split on ASCII spaces, A to Z are lower-cased, and shingles are 64-bit hashes.

    ``count_links`` adds ``n_links``, the number of other rows that each row links to directly.
    This also compares pairs that are already connected, so it is much slower on large clusters of
    near-duplicates.

    A text with fewer than ``shingle_words`` words has one shingle. A text that is null or has no
    words has no shingles and is never linked. Duplicate rows each produce an output row. A
    component id is null only if all ids in the component are null. Other columns are ignored.
    ``block_bytes`` and ``tile_shingles`` affect only performance. Empty input produces an empty
    result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must be in (0, 1], and shingle_words at least 1")
    prefix_filter = PrefixFilter(Fraction(threshold).limit_denominator(1_000_000))
    keyed_df = docs.select(
        "doc_id", _text_key().alias("text_key"), sanitize_text().alias("text")
    )
    metadata_df = materialize(
        keyed_df.selectExpr("doc_id", "text_key", "octet_length(text) AS bytes")
    )
    total_bytes = metadata_df.agg(F.sum(col("bytes") + _ROW_BYTES)).first()[0] or 1
    sets_df = _build_signature_sets(
        keyed_df, -(-total_bytes // block_bytes), shingle_words, prefix_filter
    )
    if count_links:
        copies_df = metadata_df.groupBy("text_key").agg(count("*").alias("copies"))
        sets_df = sets_df.join(copies_df, "text_key")
        edges_df = materialize(counted_links(sets_df, prefix_filter, tile_shingles))
        texts_df = _with_link_counts(sets_df, edges_df)
    else:
        edges_df = find_spanning_edges(sets_df, prefix_filter, tile_shingles)
        texts_df = sets_df.select("text_key", "node", "n_shingles")
    members_df = skew_join(metadata_df, texts_df, ["text_key"])
    labelled_df = label_components(
        members_df, edges_df.selectExpr("node", "root AS neighbour"), "doc_id"
    )
    return labelled_df.select(
        "doc_id", *texts_df.columns[2:], "component_id", "text_key"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each component from :func:`jaccard_components`.

    All columns are preserved. Rows with the same id and text are deduplicated to a single row.
    """
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    representatives_df = (
        jaccard_components(docs, shingle_words, threshold)
        .where("doc_id <=> component_id")
        .select(struct("doc_id", "text_key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, struct("doc_id", _text_key().alias("text_key")))
        .join(representatives_df, key_col, "left_semi")
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .where(col(row_number_col) == 1)
        .drop(key_col, row_number_col)
    )


def partition_into_blocks(keyed_df: DataFrame, num_blocks: int) -> DataFrame:
    """Return one row per ``text_key``, with its ``text`` and assigned ``block``.

    Each scan task may emit its own copy of a frequent text. Spark drops these duplicates while
    sorting, so they do not increase the size of the block loaded by the Python worker.
    """
    return (
        keyed_df.select("text_key", "text")
        .mapInArrow(_deduplicate_batches, "text_key binary, text string")
        .withColumn("block", pmod(F.hash("text_key"), num_blocks))
        .repartitionById(get_task_count(keyed_df.sparkSession), "block")
        .dropDuplicates(["block", "text_key"])
    )


def _text_key() -> Column:
    return unhex(left(sha2(sanitize_text(), 256), lit(32)))


def _with_link_counts(sets_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``n_links``, counting a row's exact duplicates and all copies of similar texts."""
    link_totals_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    return sets_df.join(link_totals_df, "node", "left").selectExpr(
        *("text_key", "node", "n_shingles"),
        "if(node IS NULL, 0, copies - 1 + ifnull(links, 0)) AS n_links",
    )


def _build_signature_sets(
    keyed_df: DataFrame,
    min_blocks: int,
    shingle_words: int,
    prefix_filter: PrefixFilter,
) -> DataFrame:
    """Materialize one row per distinct text, with ``shared`` shingles if it has ``signatures``."""
    num_tasks = get_task_count(keyed_df.sparkSession)
    num_blocks = num_tasks * -(-min_blocks // num_tasks)
    texts_df = partition_into_blocks(keyed_df, num_blocks)
    responses_df = (
        texts_df.groupBy("block")
        .applyInArrow(
            lambda block: _build_level_requests(block, shingle_words, num_blocks),
            "bucket int, sender int, shingles binary, counts binary",
        )
        .repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_build_level_responses, "bucket int, sender int, levels binary")
        .repartitionById(num_tasks, "sender")
    )
    # Recomputing a block's shingles is cheaper than storing them, as they are larger than the text.
    return materialize_iteration(
        texts_df.groupBy("block")
        .cogroup(responses_df.groupBy("sender"))
        .applyInArrow(
            lambda block, responses: _compute_block_signatures(
                block, responses, shingle_words, num_blocks, prefix_filter
            ),
            "text_key binary, node long, n_shingles long, n_shared long, shared binary, "
            "sketch array<long>, signatures array<long>",
        )
    )


def _deduplicate_texts(rows: pa.Table | pa.RecordBatch) -> pa.Table | pa.RecordBatch:
    """Return one row per text, sorted by key so the order is deterministic across task retries."""
    keys, _ = unpack(rows["text_key"], "S16")
    return rows.take(np.unique(keys, return_index=True)[1])


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within and across adjacent batches, so a task emits a frequent text once."""
    previous_keys = pa.array([], pa.binary())
    for batch in map(_deduplicate_texts, batches):
        yield batch.filter(pc.invert(pc.is_in(batch["text_key"], previous_keys)))
        previous_keys = batch["text_key"]


def _build_level_requests(
    block: pa.Table, shingle_words: int, num_buckets: int
) -> pa.Table:
    """Pack a block's shingles and their counts into one row per hash-range bucket.

    Within a bucket, shingles are identified by 32 bits of their hash. Colliding shingles share a
    frequency level, which makes the ordering slightly less selective but does not affect results.
    """
    shingle_sets = build_shingle_sets(
        _deduplicate_texts(block)["text"].combine_chunks(), shingle_words
    )
    bucket_ids = (shingle_sets.shingles >> np.uint64(32)) * np.uint64(
        num_buckets
    ) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(bucket_ids.astype(np.int64), prepend=-1))
    offsets = np.append(starts, len(bucket_ids))
    return pa.table(
        {
            "bucket": bucket_ids[starts].astype(np.int32),
            "sender": pa.repeat(block["block"][0], len(starts)),
            "shingles": pack(shingle_sets.shingles.astype(np.uint32), offsets),
            "counts": pack(
                np.bincount(shingle_sets.members).astype(np.uint32), offsets
            ),
        }
    )


def _build_level_responses(bucket: pa.Table) -> pa.Table:
    """Return a one-byte frequency level for each shingle a block requested, in request order."""
    shingles, offsets = unpack(bucket["shingles"], np.uint32)
    shingle_ids, _ = pd.factorize(shingles)
    levels = frequency_levels(
        np.bincount(shingle_ids, unpack(bucket["counts"], np.uint32)[0])
    )
    packed_levels = pack(levels[shingle_ids], offsets)
    return pa.table(
        {
            "bucket": bucket["bucket"],
            "sender": bucket["sender"],
            "levels": packed_levels,
        }
    )


def _compute_block_signatures(
    block: pa.Table,
    responses: pa.Table,
    shingle_words: int,
    num_blocks: int,
    prefix_filter: PrefixFilter,
) -> pa.Table:
    block = _deduplicate_texts(block)
    shingle_sets = build_shingle_sets(block["text"].combine_chunks(), shingle_words)
    levels = unpack(responses.sort_by("bucket")["levels"], np.uint8)[0][
        shingle_sets.members
    ]
    sizes = np.diff(shingle_sets.offsets)
    n_shared = row_sums(levels > 0, shingle_sets.offsets)
    packed_shared: list[bytes | None] = [None] * len(block)
    sketches: list[np.ndarray | None] = [None] * len(block)
    signatures: list[list[int] | None] = [None] * len(block)
    for row in np.flatnonzero(prefix_filter.may_link(sizes, n_shared)):
        row_slice = slice(shingle_sets.offsets[row], shingle_sets.offsets[row + 1])
        shingles = shingle_sets.shingles[shingle_sets.members[row_slice]]
        shared_shingles = shingles[levels[row_slice] > 0]
        packed_shared[row], sketches[row] = shared_shingles.tobytes(), parity_sketch(
            shared_shingles
        )
        signatures[row] = prefix_filter.signatures(shingles, levels[row_slice])
    # The high bits of a node id encode the fraction of unshared shingles, so the smallest id in a
    # cluster belongs to its most representative member.
    uniqueness = 255 * (sizes - n_shared) // np.maximum(sizes, 1)
    node_ids = (
        uniqueness << 55
        | np.arange(len(block)) * num_blocks + block["block"].to_numpy()
    )
    return pa.table(
        {
            "text_key": block["text_key"],
            "node": pa.array(node_ids, mask=sizes == 0),
            "n_shingles": sizes,
            "n_shared": n_shared,
            "shared": pa.array(packed_shared, pa.binary()),
            "sketch": pa.array(sketches, pa.list_(pa.int64())),
            "signatures": pa.array(signatures, pa.list_(pa.int64())),
        }
    )
