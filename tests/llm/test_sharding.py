"""Tests for the Feistel permutation and the shard assignment derived from it."""

from __future__ import annotations

import re
import struct

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    spark_xxhash64,
    table,
    add_conflicting_columns,
)
from tests.support import configured, rows
from threatflow.llm.sharding import Permutation, assign_shards, write_shards

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("size", [1, 2, 3, 5, 64, 65, 1_000, 10_001])
def test_permutation_is_bijective_and_invertible(spark, size):
    permutation = Permutation(size, seed=size)
    permuted = spark.range(size).withColumn("position", permutation.forward(col("id")))
    actual = rows(
        permuted.select("position", permutation.backward(col("position")) == col("id"))
    )
    assert actual == [(position, True) for position in range(size)]


def test_permutation_supports_random_access_over_a_trillion_rows(spark):
    permutation = Permutation(10**12 + 7)
    ids_df = spark.range(0, permutation.size, 10**9)
    permuted = ids_df.withColumn("position", permutation.forward(col("id")))
    assert permuted.where(permutation.backward(col("position")) != col("id")).isEmpty()
    assert abs(permuted.corr("id", "position")) < 0.1


def test_shards_are_balanced_contiguous_shuffled_and_deterministic(spark):
    docs = documents(spark, ["text"] * 2_003)
    with configured(spark, NO_COALESCING):
        assigned = assign_shards(docs.repartition(5), 8)
    assert rows(assigned, "slot", "shard") == [
        divmod(position, 8) for position in range(2_003)
    ]
    assert assigned.where("row_number != doc_id").isEmpty()
    assignments = rows(assigned, "doc_id", "shard", "slot")
    same_shard_pairs = sum(
        prev[1] == curr[1] for prev, curr in zip(assignments, assignments[1:])
    )
    assert 200 < same_shard_pairs < 300 and abs(assigned.corr("doc_id", "slot")) < 0.1
    assert assignments == rows(assign_shards(docs, 8), "doc_id", "shard", "slot")
    assert assignments != rows(
        assign_shards(docs, 8, seed=1), "doc_id", "shard", "slot"
    )


def test_skewed_key_is_numbered_across_multiple_partitions(spark):
    skewed_df = spark.range(0, 4_000, numPartitions=16).select(lit(7).alias("doc_id"))
    with configured(spark, NO_COALESCING):
        assigned = assign_shards(skewed_df, 8)
    assert rows(assigned, "slot", "shard") == [
        divmod(position, 8) for position in range(4_000)
    ]
    assert max(rows(assigned.groupBy(spark_partition_id()).count(), "count")) <= (
        1_000,
    )


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark, capsys):
    docs = table(
        spark, "documents", [(None, None), (1, ""), (1, ""), (2, "w" * 3_000_000)]
    )
    assigned = assign_shards(add_conflicting_columns(docs, "shard", "slot"), 3)
    assert rows(assigned, "shard", "slot") == [(0, 0), (0, 1), (1, 0), (2, 0)]
    assert_conflicting_columns_preserved(assigned)
    assert assign_shards(docs.limit(0), 3).isEmpty()
    assigned.explain()
    assert not re.search("Python|Arrow|Pandas|SinglePartition", capsys.readouterr().out)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    with configured(spark, NO_COALESCING):
        write_shards(
            assign_shards(documents(spark, ["text"] * 200), 2), str(tmp_path / "out")
        )
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) > 1 and slots == list(range(100))


def test_shard_assignments_match_reference_feistel_network(spark):
    size, height, width, seed = 1_001, 32, 32, 5

    def permute(index):
        while True:
            for round_index in range(8):
                left, right = divmod(index, width)
                shift = spark_xxhash64(
                    struct.pack("<i", seed), struct.pack("<i", round_index), right
                )
                index = height * right + (left + shift) % height
            if index < size:
                return index

    assigned = assign_shards(
        spark.range(size).selectExpr("-3 * id AS doc_id"), 7, seed=seed
    )
    assignments = [
        assignment for _, *assignment in rows(assigned, "doc_id", "slot", "shard")
    ]
    assert assignments == [list(divmod(permute(index), 7)) for index in range(size)]
