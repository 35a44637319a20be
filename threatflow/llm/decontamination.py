"""Detect benchmark contamination in a training corpus using a positional inverted index.

The corpus is indexed once and can then be searched for any number of benchmarks. The index is
partitioned into segments of whole documents, each with its own postings, so building it needs no
shuffle and every posting list fits in a task, however frequent its term. A search shuffles only the
postings of the benchmark's terms, and each task matches one segment against one block of items.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Each item is
searched for as sliding windows of words; an item shorter than the window size is a single window.

Edge cases:

- A null text has no words. An item without words matches nothing.
- Each document row is evaluated independently and gets its own result, even if its id is null or
  duplicated. A long text is processed in chunks and uses a few times its size in memory.
- Rows that share an ``item_id`` are one item. An item with a null id contributes hits but is not
  listed in ``item_ids``.
- With no items every document is clean, and with no documents the results are empty.
- Only ``doc_id``, ``item_id`` and ``text`` are read. Match removal passes other columns through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threatflow.llm.arrays import lengths_to_offsets
from threatflow.llm.batches import (
    with_arrow_columns,
    iter_batch_slices,
    sanitize_text,
    unique_column_name,
)
from threatflow.llm.postings import (
    NO_TERM,
    PostingLists,
    Tokens,
    build_inverted_index,
    concat_tokens,
    tokenize,
    remove_word_ranges,
)
from threatflow.operators.skew import lookup_join
from threatflow.session import new_scratch_path, get_task_count, materialize_iteration

SEGMENT_WORDS = 4 << 20
# Every block contains the frequent words, so it needs its own copy of most of a segment's postings.
# With blocks as large as segments, those copies are no larger than the items themselves.
BLOCK_BYTES = 16 << 20

# Fixed per-document overhead when sizing a segment, in words. It applies to empty documents too.
_WORDS_PER_DOCUMENT = 16
# Sentinel term that no word can equal. Its posting list encodes the document boundaries.
_DOCUMENT_ENDS_TERM = ""
_ROW_KEY = ["segment", "slot"]
_WINDOW_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index with one row per term and one row per document in each ``segment``."""

    rows: DataFrame

    @property
    def postings(self) -> DataFrame:
        return self.rows.where("term IS NOT NULL").select(
            "segment", "term", "positions"
        )

    @property
    def documents(self) -> DataFrame:
        return self.rows.where("slot IS NOT NULL").drop("term", "positions")


def build_index(
    docs: DataFrame, path: str | None = None, segment_words: int = SEGMENT_WORDS
) -> PositionalIndex:
    """Write a positional index of ``docs`` to a new ``path``, by default in shared scratch space."""
    spark = docs.sparkSession
    schema = StructType.fromDDL(
        "segment bigint, term string, positions binary, slot bigint, n_words bigint, hash bigint"
    ).add("doc_id", docs.select("doc_id").schema[0].dataType)
    arrow_schema = to_arrow_schema(schema)

    def make_batch(segment: int, **columns: pa.Array) -> pa.RecordBatch:
        n_rows = len(next(iter(columns.values())))
        null_columns = {
            field.name: pa.nulls(n_rows, field.type) for field in arrow_schema
        }
        return pa.record_batch(
            null_columns | columns | {"segment": np.full(n_rows, segment)}, arrow_schema
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment = TaskContext.get().partitionId() << 32
        for segment, (doc_keys, tokens) in enumerate(
            _iter_segments(batches, segment_words), first_segment
        ):
            slots = np.arange(len(doc_keys))
            doc_lengths = tokens.counts.astype(np.uint32).tobytes()
            doc_ids, hashes = doc_keys.columns
            yield make_batch(
                segment, doc_id=doc_ids, hash=hashes, slot=slots, n_words=tokens.counts
            )
            yield make_batch(
                segment, term=[_DOCUMENT_ENDS_TERM], positions=[doc_lengths]
            )
            yield make_batch(
                segment, term=tokens.vocabulary, positions=build_inverted_index(tokens)
            )

    path = path or new_scratch_path(spark)
    texts = docs.select("doc_id", _text_hash(), sanitize_text().alias("text"))
    index_df = texts.mapInArrow(index_partition, schema)
    # Terms and posting lists are unique within a segment, so dictionary encoding only adds overhead.
    write_options = {
        f"parquet.enable.dictionary#{name}": "false" for name in ("term", "positions")
    }
    index_df.write.options(**write_options).parquet(path)
    return PositionalIndex(spark.read.schema(schema).parquet(path))


def open_index(spark: SparkSession, *paths: str) -> PositionalIndex:
    """Load and union persisted indexes, so that a growing corpus can be indexed incrementally."""
    index_dfs = (
        spark.read.parquet(path).withColumn("segment", col("segment") * len(paths) + i)
        for i, path in enumerate(paths)
    )
    return PositionalIndex(reduce(DataFrame.unionByName, index_dfs))


def find_matches(
    index: PositionalIndex,
    items: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the document spans matched by each item's windows.

    ``start`` and the exclusive ``end`` are zero-based word offsets in the document. A window also
    matches with up to ``slop`` extra words between its own, in which case ``is_exact`` is false.
    Overlapping matches with the same item text and ``is_exact`` value are merged into one span.
    """
    spans = _find_match_spans(index, items, window_words, slop, block_bytes)
    return spans.join(index.documents, _ROW_KEY).select(
        "doc_id", "item_id", "start", "end", "is_exact"
    )


def compute_contamination(
    index: PositionalIndex,
    items: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``n_words``, matched word count ``n_hit`` and sorted ``item_ids``."""
    spans = _find_match_spans(index, items, window_words, slop, block_bytes)
    preceding_spans = (
        Window.partitionBy(*_ROW_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = col("end") - greatest("start", F.max("end").over(preceding_spans))
    item_ids = sort_array(collect_set("item_id"))
    hits = (
        spans.withColumn("fresh", greatest(newly_covered, lit(0)))
        .groupBy(*_ROW_KEY)
        .agg(F.sum("fresh").alias("n_hit"), item_ids.alias("item_ids"))
    )
    return index.documents.join(hits, _ROW_KEY, "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "n_hit IS NOT NULL AS contaminated",
    )


def remove_matches(
    docs: DataFrame,
    index: PositionalIndex,
    items: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    margin_words: int = 0,
) -> DataFrame:
    """Remove every match, plus ``margin_words`` on each side, from the indexed documents' ``text``.

    Each span, from the start of its first word to the end of its last, is replaced by a line break.
    ``n_removed`` counts the removed words and overwrites any existing column of that name. All rows
    are returned. Rows with no match, or modified since indexing, keep their text even if it is
    null. The words on either side of a removed span become adjacent and are not searched again.
    """
    if margin_words < 0:
        raise ValueError("the margin cannot be negative")
    key_col, ranges_col, cleaned_col = (
        unique_column_name(docs, base) for base in ("key", "cuts", "shortened")
    )
    padded_range = array(
        greatest(col("start") - margin_words, lit(0)),
        least(col("end") + margin_words, "n_words"),
    )
    ranges_by_doc = (
        _find_match_spans(index, items, window_words, slop, BLOCK_BYTES)
        .join(index.documents, _ROW_KEY)
        .groupBy(struct("doc_id", "hash").alias(key_col))
        .agg(flatten(collect_set(padded_range)).alias(ranges_col))
    )
    keyed_docs = docs.withColumn(key_col, struct("doc_id", _text_hash()))
    cleaned_docs = with_arrow_columns(
        lookup_join(keyed_docs, ranges_by_doc, [key_col], "left"),
        f"{cleaned_col} string, n_removed bigint",
        lambda texts, ranges: dict(
            zip((cleaned_col, "n_removed"), _remove_word_ranges(texts, ranges))
        ),
        when(col(ranges_col).isNotNull(), sanitize_text()),
        coalesce(ranges_col, array()),
    )
    return cleaned_docs.withColumn("text", coalesce(cleaned_col, "text")).drop(
        key_col, ranges_col, cleaned_col
    )


def _remove_word_ranges(
    texts: pa.Array, ranges: pa.Array
) -> tuple[list[bytes | None], np.ndarray]:
    """Remove flattened (start, end) word ranges from non-null texts; return texts and removal counts."""
    cleaned_texts = [None] * len(texts)
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(texts.is_valid()):
        starts, ends = _merge_overlapping_ranges(
            ranges[row].values.to_numpy().reshape(-1, 2).T
        )
        cleaned_texts[row] = remove_word_ranges(texts[row].as_buffer(), starts, ends)
        n_removed[row] = (ends - starts).sum()
    return cleaned_texts, n_removed


def _text_hash() -> Column:
    return xxhash64("text").alias("hash")


def _iter_segments(
    batches: Iterator[pa.RecordBatch], segment_words: int
) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    key_batches, token_batches, size = [], [], 0
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"]):
            # Copy the rows, since a zero-copy slice would keep the whole text batch in memory.
            key_batches.append(
                batch.drop_columns("text").take(
                    np.arange(row_slice.start, row_slice.stop)
                )
            )
            token_batches.append(tokens := tokenize(batch["text"][row_slice]))
            size += max(len(tokens.ids), tokens.vocabulary.nbytes // 8)
            size += _WORDS_PER_DOCUMENT * len(tokens.counts)
            if size >= segment_words:
                yield pa.concat_batches(key_batches), concat_tokens(token_batches)
                key_batches, token_batches, size = [], [], 0
    if token_batches:
        yield pa.concat_batches(key_batches), concat_tokens(token_batches)


def _find_match_spans(
    index: PositionalIndex,
    items: DataFrame,
    window_words: int,
    slop: int,
    block_bytes: int,
) -> DataFrame:
    if window_words < 1 or slop < 0:
        raise ValueError("a window needs a word, and the slop cannot be negative")
    items = items.select("item_id", sanitize_text().alias("text")).distinct()
    n_blocks = (
        items.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    ) // block_bytes + 1
    items = materialize_iteration(
        items.withColumn("block", pmod(xxhash64("item_id", "text"), n_blocks))
    )

    def extract_terms(block: pa.Table) -> pa.Table:
        terms = [
            _DOCUMENT_ENDS_TERM,
            *tokenize(block["text"].combine_chunks()).vocabulary.to_pylist(),
        ]
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(terms)), "term": terms}
        )

    terms = items.groupBy("block").applyInArrow(
        extract_terms, "block bigint, term string"
    )
    items_by_block = items.groupBy("block").agg(
        collect_list(struct("item_id", "text")).alias("items")
    )
    postings = lookup_join(index.postings, terms, ["term"])
    # Join a block's items only to the sentinel row, which every tile has, to send them once per tile.
    postings = postings.withColumn(
        "carries", when(col("term") == _DOCUMENT_ENDS_TERM, col("block"))
    )
    tiles = lookup_join(
        postings,
        items_by_block.withColumnRenamed("block", "carries"),
        ["carries"],
        "left",
    )
    schema = StructType.fromDDL(
        "segment bigint, slot bigint, start bigint, end bigint, is_exact boolean"
    ).add("item_id", items.schema["item_id"].dataType)
    return (
        # Spark serializes a run of null arrays to Python far more slowly than a run of empty ones.
        tiles.withColumn("items", coalesce("items", array()))
        .drop("carries")
        .repartition(get_task_count(items.sparkSession), "segment", "block")
        .groupBy("segment", "block")
        .applyInArrow(lambda tile: _search_tile(tile, window_words, slop), schema)
    )


def _search_tile(tile: pa.Table, window_words: int, slop: int) -> pa.Table:
    """Return the spans in one segment that match the items in one block."""
    sentinel_row = tile.filter(pc.field("term") == _DOCUMENT_ENDS_TERM)
    doc_offsets = lengths_to_offsets(
        np.frombuffer(sentinel_row["positions"][0].as_buffer(), np.uint32)
    )
    items = sentinel_row["items"][0].values
    tokens = tokenize(items.field("text"))
    term_rows = pc.index_in(tokens.vocabulary, tile["term"].combine_chunks())
    postings = PostingLists(tile["positions"].take(term_rows).fill_null(b""))

    span_batches = []
    for phrases, phrase_items in _iter_window_batches(
        tokens, window_words, postings.lengths > 0
    ):
        phrase_lengths = (phrases != NO_TERM).sum(axis=1)
        for phrase_idx, starts, ends in postings.match(phrases, slop):
            slots = np.searchsorted(doc_offsets, starts, "right") - 1
            matches = np.stack(
                [
                    phrase_items[phrase_idx],
                    ends - starts == phrase_lengths[phrase_idx],
                    slots,
                    starts,
                    ends,
                ]
            )
            span_batches.append(
                _merge_overlapping_ranges(matches[:, ends <= doc_offsets[slots + 1]])
            )
    item_indices, is_exact, slots, starts, ends = _merge_overlapping_ranges(
        np.concatenate(span_batches, axis=1)
    )
    return pa.table(
        {
            "segment": pa.repeat(sentinel_row["segment"][0], len(slots)),
            "slot": slots,
            "start": starts - doc_offsets[slots],
            "end": ends - doc_offsets[slots],
            "is_exact": is_exact.astype(bool),
            "item_id": items.field("item_id").take(item_indices),
        }
    )


def _iter_window_batches(
    items: Tokens, width: int, is_indexed: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield one or more batches of (windows, item indices), skipping windows with unindexed terms."""
    window_offsets = lengths_to_offsets(
        np.where(items.counts > 0, np.maximum(items.counts - width + 1, 1), 0)
    )
    shifts = lengths_to_offsets(items.counts) - window_offsets
    cum_missing = lengths_to_offsets(~is_indexed[items.ids])
    for window_ids in np.array_split(
        np.arange(window_offsets[-1]), window_offsets[-1] // _WINDOW_BATCH_SIZE + 1
    ):
        item_indices = np.searchsorted(window_offsets, window_ids, "right") - 1
        starts = window_ids + shifts[item_indices]
        ends = starts + np.minimum(items.counts[item_indices], width)
        is_candidate = cum_missing[ends] == cum_missing[starts]
        positions = starts[is_candidate, None] + np.arange(width)
        terms = items.ids.take(positions, mode="clip")
        terms[positions >= ends[is_candidate, None]] = NO_TERM
        unique_windows = np.unique(
            np.column_stack([terms, item_indices[is_candidate]]), axis=0
        )
        yield unique_windows[:, :-1], unique_windows[:, -1]


def _merge_overlapping_ranges(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent ranges per group. Each column is ``(*group_key, start, end)``."""
    if not matches.size:
        return matches
    matches = matches[:, np.lexsort(matches[-2::-1])]
    group_keys = matches[:-2]
    starts = matches[-2]
    ends = matches[-1]
    # Offset each group past all earlier ones so that a single running maximum covers every group.
    group_offsets = lengths_to_offsets(np.diff(group_keys, axis=1).any(axis=0)) << 32
    running_max_end = np.maximum.accumulate(ends + group_offsets)
    first_indices = np.flatnonzero(
        np.append(True, (starts + group_offsets)[1:] > running_max_end[:-1])
    )
    return np.vstack(
        [matches[:-1, first_indices], np.maximum.reduceat(ends, first_indices)]
    )
