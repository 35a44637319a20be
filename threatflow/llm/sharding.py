"""A reproducible global shuffle into shards, using only DataFrame operations.

Rows are numbered in a fixed order, and a keyed Feistel network permutes the row numbers (Black and
Rogaway, 2002). A row's position can be computed from its row number and vice versa, so a reader can
resume at any slot without an index.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from threatflow.operators.skew import with_global_row_number

_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers 0 to ``size - 1``, determined by ``seed``."""

    size: int
    seed: int = 0

    def forward(self, index: Column) -> Column:
        """Map ``index`` to its permuted position."""
        height, width = self._sides()

        def apply_round(value: Column, round_id: Column) -> Column:
            right = value % width
            return (
                height * right
                + (_int_div(value, width) + self._shift(round_id, right)) % height
            )

        return self._walk(index, list(range(_ROUNDS)), apply_round)

    def backward(self, position: Column) -> Column:
        """Map a permuted ``position`` back to its original index."""
        height, width = self._sides()

        def invert_round(value: Column, round_id: Column) -> Column:
            right = _int_div(value, height)
            return (
                width * pmod(value % height - self._shift(round_id, right), height)
                + right
            )

        return self._walk(position, list(reversed(range(_ROUNDS))), invert_round)

    def _sides(self) -> tuple[int, int]:
        """Return the network's two near-equal moduli, whose product is at least ``size``."""
        height = isqrt(max(self.size - 1, 0)) + 1
        return height, max(1, -(-self.size // height))

    def _shift(self, round_id: Column, right: Column) -> Column:
        return pmod(xxhash64(lit(self.seed), round_id, right), self._sides()[0])

    def _walk(
        self,
        start: Column,
        round_ids: list[int],
        round_fn: Callable[[Column, Column], Column],
    ) -> Column:
        """Cycle-walk: apply the network repeatedly until the value is below ``size``.

        A walk visits each out-of-range value at most once. There are at most ``sqrt(size)`` such
        values, so it always terminates, and very few rows need a second pass.
        """
        height, width = self._sides()

        def apply_network(value: Column) -> Column:
            return aggregate(lit(round_ids), value, round_fn)

        def walk_step(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(apply_network(value))

        def cycle_walk(value: Column) -> Column:
            attempts = sequence(lit(0), lit(height * width - self.size))
            return when(value < self.size, value).otherwise(
                aggregate(attempts, value, walk_step)
            )

        return aggregate(lit(round_ids), start.cast("long"), round_fn, cycle_walk)


def assign_shards(
    df: DataFrame, shards: int, order: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add a zero-based ``row_number``, a ``shard`` and a contiguous ``slot`` within that shard.

    Position ``slot * shards + shard`` is the permuted row number, so shard sizes differ by at most
    one row, and reading the shards round-robin yields the same sequence for any shard count.

    Rows are numbered globally by the ``order`` columns, nulls first. Rows that tie on all of them
    get distinct positions in an unspecified order. Empty input returns an empty result. Existing
    columns with the three output names are overwritten, and all others are preserved.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    # Break ties by input partition ID so that a large group of ties spans many range partitions.
    sort_keys = [f"key_{index}" for index in range(len(order) + 1)]
    packed = df.select(*order, spark_partition_id(), struct("*")).toDF(
        *sort_keys, "row"
    )
    numbered = with_global_row_number(packed, sort_keys, "number").withColumn(
        "number", col("number") - 1
    )
    position = Permutation(numbered.count(), seed).forward(col("number"))
    output_row = (
        col("row")
        .withField("row_number", col("number"))
        .withField("shard", (col("position") % shards).cast("int"))
        .withField("slot", _int_div(col("position"), shards))
    )
    return (
        numbered.withColumn("position", position)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with file names in slot order.

    Each shard is range-partitioned by slot to keep writes parallel even with few shards.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_path)


def _int_div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
