"""Per-group membership checksums, for comparing groups that are too large to collect."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, collect_list, expr, sha2, sort_array

from threatflow.operators.skew import lookup_join, with_row_number_by_key

_MEMBERS_PER_PIECE = 1024


def compute_member_digests(
    rows: DataFrame, keys: Sequence[str], member_col: str, name: str
) -> DataFrame:
    """Return the SHA-256 of each non-null key's non-null members, sorted ascending and comma-joined.

    Large groups are sorted and serialized in chunks across many tasks. Only the hashing, which
    cannot be parallelized, runs in a single task, holding one batch of chunks in memory at a time.
    """
    large_groups = rows.groupBy(*keys).count().filter(col("count") > _MEMBERS_PER_PIECE)
    with_counts = lookup_join(
        rows.select(*keys, member_col), large_groups, keys, "left"
    )
    digest_expr = sha2(_concat_sorted_members(member_col), 256).alias(name)
    small_group_digests = (
        with_counts.filter("count IS NULL").groupBy(*keys).agg(digest_expr)
    )
    chunks = (
        with_row_number_by_key(
            with_counts.filter("count IS NOT NULL"), keys, [member_col], "rank"
        )
        .groupBy(*keys, expr(f"rank DIV {_MEMBERS_PER_PIECE} AS piece"))
        .agg(
            _concat_sorted_members(member_col).alias(name),
            expr("bool_or(rank = count) AS is_last"),
        )
    )

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = hashlib.sha256()
        for batch in batches:
            digests = []
            for chunk, is_last in zip(batch[name], batch["is_last"].to_pylist()):
                hasher.update(chunk.as_buffer())
                if is_last:
                    digests.append(hasher.hexdigest())
                    hasher = hashlib.sha256()
                else:
                    hasher.update(b",")
            completed_groups = batch.filter(batch["is_last"]).select(list(keys))
            yield completed_groups.append_column(name, pa.array(digests, pa.string()))

    sorted_chunks = chunks.repartition(*keys).sortWithinPartitions(*keys, "piece")
    return small_group_digests.union(
        sorted_chunks.mapInArrow(hash_chunks, small_group_digests.schema)
    )


def _concat_sorted_members(member_col: str) -> Column:
    return array_join(sort_array(collect_list(member_col)).cast("array<string>"), ",")
