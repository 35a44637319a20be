"""Subtree totals by time-forward processing: each node sends its totals to its parent.

Spark's external sort orders each shard's nodes by descending depth, so a node is processed after
all its children. Pending messages are held in a priority queue that spills when it grows large.

A node is identified by its ``depth`` and ``node`` number, and ``parent`` is the node number of
its parent. ``totals`` is an array of longs.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import batched, count
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, expr, zip_with

from threatflow.llm.files import resolve_filesystem
from threatflow.session import qualified_path, new_scratch_path, materialize_iteration

QUEUE_ENTRIES = 200_000

Entry = tuple[int, ...]
_NODE_KEY = ["depth", "node"]


class SpillingQueue:
    """An external-memory min-priority queue of fixed-length tuples of 64-bit integers.

    When the heap exceeds ``capacity`` entries, it is spilled to ``folder`` as a sorted run. Only
    one small block per run stays in memory, and a run's file is deleted once it has been read.
    """

    _BLOCK_ENTRIES = 512

    def __init__(self, folder: str, capacity: int = QUEUE_ENTRIES) -> None:
        self._folder, self._capacity = folder, capacity
        self._heap: list[Entry] = []
        self._runs: list[tuple[Entry, int, Iterator[Entry]]] = []
        self._tie_breaks = count()

    def push(self, entry: Entry) -> None:
        heapq.heappush(self._heap, entry)
        if len(self._heap) > self._capacity:
            self._advance(self._spilled())

    def pop_before(self, bound: Entry) -> Iterator[Entry]:
        """Pop and yield all entries less than ``bound``, in ascending order."""
        heap, runs = self._heap, self._runs
        while True:
            if runs and runs[0][0] < bound and not (heap and heap[0] < runs[0][0]):
                entry, _, run = heapq.heappop(runs)
                self._advance(run)
                yield entry
            elif heap and heap[0] < bound:
                yield heapq.heappop(heap)
            else:
                return

    def close(self) -> None:
        for _, _, run in self._runs:
            run.close()

    def _advance(self, run: Iterator[Entry]) -> None:
        if (entry := next(run, None)) is not None:
            heapq.heappush(self._runs, (entry, next(self._tie_breaks), run))

    def _spilled(self) -> Iterator[Entry]:
        filesystem, folder = resolve_filesystem(self._folder)
        path = f"{folder}/run-{uuid.uuid4().hex}"
        width = len(self._heap[0])
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(path) as file:
            for block in batched(sorted(self._heap), self._BLOCK_ENTRIES):
                file.write(np.array(block, np.int64).tobytes())
        self._heap.clear()
        try:
            with filesystem.open_input_file(path) as file:
                while block := file.read(self._BLOCK_ENTRIES * width * 8):
                    entries = np.frombuffer(block, np.int64).reshape(-1, width)
                    yield from map(tuple, entries.tolist())
        finally:
            filesystem.delete_file(path)


def subtree_totals(
    nodes: DataFrame, width: int, queue_entries: int = QUEUE_ENTRIES
) -> DataFrame:
    """Replace each node's ``totals`` (of length ``width``) with element-wise sums over its subtree.

    ``nodes`` is a materialized tree partitioned into connected shards, each identified by the
    ``shard_depth`` and ``shard_node`` of its root. ``is_inner`` marks nodes whose shard is not a
    complete subtree. Each shard is processed by one task, as is the set of all inner shard roots.
    """
    shard_key = ["shard_depth", "shard_node"]
    is_shard_root = col("depth") == col("shard_depth")
    outer = materialize_iteration(
        aggregate_subtrees(nodes.filter("NOT is_inner"), shard_key, queue_entries)
    )
    inner = materialize_iteration(
        _add_child_totals(nodes.filter("is_inner"), outer.filter(is_shard_root), width)
    )

    parent_shards = inner.selectExpr(
        "depth + 1 AS depth",
        "node AS parent",
        "shard_depth AS to_depth",
        "shard_node AS to_node",
    )
    shard_totals = (
        inner.groupBy(*shard_key).agg(_sum_totals(width)).toDF(*_NODE_KEY, "totals")
    )
    roots = (
        inner.filter(is_shard_root)
        .select(*_NODE_KEY, "parent")
        .join(shard_totals, _NODE_KEY)
    )
    roots = aggregate_subtrees(
        roots.join(parent_shards, ["depth", "parent"], "left"), [], queue_entries
    )
    return outer.unionByName(
        aggregate_subtrees(
            _add_child_totals(inner, roots, width), shard_key, queue_entries
        )
    )


def aggregate_subtrees(
    nodes: DataFrame, shard_key: list[str], queue_entries: int
) -> DataFrame:
    """Add to each node's ``totals`` the totals of all its descendants in the same shard.

    If ``shard_key`` is empty, all nodes form one tree, in which each node sends its totals to the
    node identified by ``to_depth`` and ``to_node``.
    """
    spark, columns = nodes.sparkSession, nodes.columns
    spill_dir = qualified_path(spark, new_scratch_path(spark))
    if shard_key:
        to_depth = expr("if(depth > shard_depth, depth - 1, NULL)")
        nodes = nodes.withColumns({"to_depth": to_depth, "to_node": col("parent")})

    def propagate_totals(
        queue: SpillingQueue, rows: Iterable[tuple]
    ) -> Iterator[list[int]]:
        for depth, node, to_depth, to_node, totals in rows:
            for message in queue.pop_before((-depth, node + 1)):
                totals = list(map(add, totals, message[2:]))
            if to_depth is not None:
                queue.push((-to_depth, to_node, *totals))
            yield totals

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with closing(SpillingQueue(spill_dir, queue_entries)) as queue:
            for batch in batches:
                inputs = batch.select(
                    [*_NODE_KEY, "to_depth", "to_node", "totals"]
                ).to_pydict()
                totals = pa.array(
                    propagate_totals(queue, zip(*inputs.values())), batch["totals"].type
                )
                yield batch.set_column(
                    batch.schema.get_field_index("totals"), "totals", totals
                )

    partitioned = nodes.repartition(*shard_key) if shard_key else nodes.repartition(1)
    ordered = partitioned.sortWithinPartitions(*shard_key, desc("depth"), "node")
    return ordered.mapInArrow(aggregate_partition, ordered.schema).select(*columns)


def _add_child_totals(nodes: DataFrame, children: DataFrame, width: int) -> DataFrame:
    """Add the totals of children in other shards, partially aggregated before the shuffle."""
    parent_key = [(col("depth") - 1).alias("depth"), col("parent").alias("node")]
    child_totals = children.groupBy(*parent_key).agg(
        _sum_totals(width).alias("received")
    )
    combined_totals = zip_with(
        "totals", "received", lambda total, received: total + received
    )
    joined = nodes.join(child_totals, _NODE_KEY, "left")
    return joined.withColumn("totals", coalesce(combined_totals, "totals")).drop(
        "received"
    )


def _sum_totals(width: int) -> Column:
    return array(*(F.sum(col("totals")[index]) for index in range(width)))
