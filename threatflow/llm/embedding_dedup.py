"""Find near-duplicate embeddings using an inverted multi-index and exact cosine verification.

Each task processes a block of neighbouring cells. A vector is shuffled once per block that it
probes, along with the list of cells it probes in that block, rather than once per cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product
from math import isqrt
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from threatflow.llm.arrays import lengths_to_offsets
from threatflow.llm.batches import with_arrow_columns, iter_batch_slices
from threatflow.llm.linking import label_components, find_local_roots
from threatflow.llm.multi_index import MultiIndex, fit_multi_index, rescale_vectors
from threatflow.llm.samples import bounded_sample
from threatflow.operators.skew import lookup_join, skew_join
from threatflow.session import materialize, get_task_count, materialize_iteration

_IS_VALID_EMBEDDING = (
    "forall(embedding, x -> (abs(x) < double('infinity')) <=> true) "
    "AND exists(embedding, x -> x != 0)"
)
_MAX_BATCH_ENTRIES = 1 << 17
_SAMPLE_ROWS_PER_CODEWORD = 256
# No pair of unit vectors needs a slack above 8, so the slack histogram has at most 2,049 bins.
_SLACK_STEP = 1 / 256
# Per-task limits on indexed (resident) and probe (visitor) vectors, as multiples of the block size.
_MOST_RESIDENTS, _MOST_VISITORS = 2, 8


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    Attributes:
        target_recall: Target recall for pairs exactly at the threshold. More similar pairs have
            higher recall. If recall on the tuning sample's ground-truth links would be lower, the
            search is widened until it also meets this target.
        sample_rows: Maximum number of vectors used to fit the codebooks. All vectors are indexed.
        cell_rows: Target mean number of vectors per cell. The codebooks grow with the data to
            maintain it, up to one codeword per 16 sampled vectors.
        block_values: Target total number of vector components indexed in a block of cells.
        tile_pairs: Candidate pair limit per tile. A block that exceeds it, or has too many
            vectors, is split into tiles.
        tile_rows: Maximum number of probe vectors, and of indexed vectors, that a task compares at
            a time within a cell.
        audit_rows: Maximum number of vectors whose ground-truth links are computed by brute force
            against all rows. One such sample tunes the search, and an independent one measures
            its recall.
    """

    target_recall: float = 0.99
    sample_rows: int = 65_536
    cell_rows: int = 64
    block_values: int = 1 << 21
    tile_pairs: int = 1 << 28
    tile_rows: int = 1024
    audit_rows: int = 1024
    seed: int = 0


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link rows whose ``embedding`` values have a cosine similarity of at least ``threshold``.

    The search is approximate, but never links a pair below the threshold. The result has one row
    per input row, with its ``vec_id`` and:

    - ``n_links``: the number of other rows that it links to directly.
    - ``component_id``: the smallest id in its connected component.
    - ``kept``: whether its own id is the component id.
    - ``recall``: recall on the evaluation sample's ground-truth links, or 1 if there are none.

    Similarities are computed in double precision. Vectors that are null, empty or zero, or have a
    null or non-finite component, are never linked. Neither are vectors of different dimensions.
    Identical vectors are indexed once and always link, so duplicate rows count towards each
    other's ``n_links``. A component id is null only if all ids in the component are null. Other
    columns are ignored. Empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    digest = struct(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    keyed_df = vectors.select(
        "vec_id", "embedding", when(expr(_IS_VALID_EMBEDDING), digest).alias("key")
    )
    valid_df = keyed_df.filter("key IS NOT NULL")
    nodes_df = materialize_iteration(
        valid_df.groupBy("key", "embedding")
        .agg(count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    index = _fit_index(nodes_df, threshold, settings)
    tuning_df = bounded_sample(nodes_df, "key", settings.audit_rows)
    index = _tune_slack(
        index,
        _count_ground_truth_links(nodes_df, tuning_df, index, threshold),
        settings.target_recall,
    )
    rehashed_df = nodes_df.withColumn("draw", xxhash64("key"))
    eval_df = materialize(bounded_sample(rehashed_df, "draw", settings.audit_rows))
    true_link_counts = _count_ground_truth_links(nodes_df, eval_df, index, threshold)
    matches_df = materialize(_search_neighbors(nodes_df, index, threshold, settings))
    degrees_df = materialize(
        nodes_df.select("key", "node", "copies")
        .join(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .selectExpr("key", "node", "copies - 1 + ifnull(links, 0) AS n_links")
    )
    members_df = skew_join(valid_df.drop("embedding"), degrees_df, ["key"]).drop("key")
    invalid_df = keyed_df.filter("key IS NULL").selectExpr("vec_id", "0L AS n_links")
    edges_df = matches_df.selectExpr("node", "root AS neighbour")
    return label_components(
        members_df.unionByName(invalid_df, True), edges_df, "vec_id"
    ).select(
        "vec_id",
        "n_links",
        "component_id",
        expr("vec_id <=> component_id AS kept"),
        lit(_estimate_recall(degrees_df, eval_df, int(true_link_counts.sum()))).alias(
            "recall"
        ),
    )


def _fit_index(
    nodes_df: DataFrame, threshold: float, settings: IndexSettings
) -> MultiIndex:
    """Fit an index on the sampled vectors that have the most common dimension."""
    target_codewords = isqrt(nodes_df.count() // settings.cell_rows) + 1
    num_codewords = max(2, min(target_codewords, settings.sample_rows // 16))
    sample_size = min(settings.sample_rows, _SAMPLE_ROWS_PER_CODEWORD * num_codewords)
    sample = bounded_sample(nodes_df, "key", sample_size).select("embedding").toArrow()
    matrices = (
        matrix
        for _, matrix in _group_by_dimension(sample["embedding"].combine_chunks())
    )
    training_matrix = max(matrices, key=len, default=np.ones((1, 2)))
    return fit_multi_index(
        training_matrix, num_codewords, threshold, settings.target_recall, settings.seed
    )


def _search_neighbors(
    nodes_df: DataFrame, index: MultiIndex, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return each node's ``links`` count and local ``root`` for every tile where it has links."""

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, threshold, settings.tile_rows)

    # A tile's cost depends on its pair count, so Spark must not coalesce partitions by byte size.
    return (
        route_to_tiles(nodes_df, index, settings)
        .repartition(get_task_count(nodes_df.sparkSession), "block", "tile")
        .groupBy("block", "tile")
        .applyInArrow(verify, "node long, root long, links long")
    )


def route_to_tiles(
    nodes_df: DataFrame, index: MultiIndex, settings: IndexSettings
) -> DataFrame:
    """Replicate each ``node``'s ``embedding`` and ``copies`` to the tiles of the blocks it probes.

    Across a block's tiles, each probe vector (``is_left``) is paired with each indexed vector
    (``is_right``) exactly once. Most blocks have a single tile. Routes are computed twice, once to
    size the blocks and once for the shuffle, which is cheaper than joining them to the vectors.
    """
    cells_per_block = settings.block_values // (settings.cell_rows * index.dimensions)
    routes_df = with_arrow_columns(
        nodes_df.select("node", "copies", "embedding"),
        "home long, stops array<struct<block: long, cells: array<long>>>",
        lambda embeddings: _assign_cells(embeddings, index, cells_per_block),
        col("embedding"),
    ).selectExpr("node", "copies", "embedding", "home", "inline(stops)")
    probe_tiles = "sequence(own_left * rights, (own_left + 1) * rights - 1)"
    indexed_tiles = "sequence(own_right, lefts * rights - 1, rights)"
    tiles_expr = f"if(own_right IS NULL, {probe_tiles}, array_union({probe_tiles}, {indexed_tiles}))"
    return (
        lookup_join(routes_df, _compute_tile_counts(routes_df, settings), ["block"])
        .selectExpr(
            "*",
            "pmod(xxhash64(node), lefts) AS own_left",
            "if(array_contains(cells, home), pmod(xxhash64(node), rights), NULL) AS own_right",
        )
        .withColumn("tile", explode(expr(tiles_expr)))
        .selectExpr(
            *routes_df.columns,
            "tile",
            "tile DIV rights = own_left AS is_left",
            "tile % rights <=> own_right AS is_right",
        )
    )


def _compute_tile_counts(routes_df: DataFrame, settings: IndexSettings) -> DataFrame:
    """Compute the probe-side and indexed-side split counts for each block with indexed vectors."""
    cell_stats_df = (
        routes_df.selectExpr("*", "size(embedding) AS length", "size(cells) AS visits")
        .selectExpr("block", "home", "length", "visits", "explode(cells) AS cell")
        .groupBy("block", "cell")
        .agg(
            expr("double(count(*)) * count_if(cell = home) AS pairs"),
            expr("sum(length / visits) AS visiting"),
            expr("sum(if(cell = home, length, 0)) AS resident"),
        )
    )

    def count_splits(size_col: str, max_size_factor: int) -> Column:
        splits_by_pairs = sqrt(F.sum("pairs") / settings.tile_pairs)
        return ceil(
            greatest(
                splits_by_pairs,
                F.sum(size_col) / (max_size_factor * settings.block_values),
            )
        )

    left_splits = count_splits("visiting", _MOST_VISITORS)
    right_splits = count_splits("resident", _MOST_RESIDENTS)
    counts_df = cell_stats_df.groupBy("block").agg(
        left_splits.alias("lefts"), right_splits.alias("rights")
    )
    return counts_df.filter("rights > 0")


def _assign_cells(
    embeddings: pa.Array, index: MultiIndex, cells_per_block: int
) -> dict[str, Any]:
    """Return each vector's home cell and the cells it probes, grouped by block.

    Cells with a lower id than the home cell are skipped, so each pair is searched from one side
    only and is never counted twice. Vectors of different dimensions go to different blocks.
    """
    home_cells = np.zeros(len(embeddings), np.int64)
    probe_groups = []
    for rows, matrix in _group_by_dimension(embeddings):
        matrix_rows, cells = index.visits(matrix)
        home_cells[rows] = cells[np.searchsorted(matrix_rows, np.arange(len(rows)))]
        blocks = index.blocks_of(cells, cells_per_block) | matrix.shape[1] << 32
        probe_groups.append(
            np.stack([cells, blocks, rows[matrix_rows]])[
                :, cells >= home_cells[rows[matrix_rows]]
            ]
        )
    probes = np.hstack(probe_groups)
    cells, blocks, rows = probes[:, np.lexsort(probes)]
    starts = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(blocks, prepend=-1))
    cell_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(np.diff(starts, append=len(cells))), cells
    )
    block_probes = pa.StructArray.from_arrays(
        [pa.array(blocks[starts]), cell_lists], ["block", "cells"]
    )
    offsets = lengths_to_offsets(np.bincount(rows[starts]))
    return {
        "home": home_cells,
        "stops": pa.ListArray.from_arrays(offsets, block_probes),
    }


def _verify_tile(tile: pa.Table, threshold: float, batch_size: int) -> pa.Table:
    nodes, copies, home_cells = (
        tile[name].to_numpy() for name in ("node", "copies", "home")
    )
    vectors = pc.list_flatten(tile["embedding"]).to_numpy().reshape(len(tile), -1)
    link_counts = np.zeros(len(tile), np.int64)
    edges = [np.empty((2, 0), np.int64)]
    for left, right in _iter_candidate_batches(tile, batch_size):
        # Vectors also probe their home cell, so count same-cell pairs only from the smaller node id.
        is_candidate = (home_cells[left, None] != home_cells[right[0]]) | (
            nodes[left, None] < nodes[right]
        )
        similarities = _cosine_similarities(
            vectors[left].astype(np.float64), vectors[right].astype(np.float64)
        )
        left_idx, right_idx = np.nonzero(is_candidate & (similarities >= threshold))
        if len(left_idx):
            np.add.at(link_counts, left[left_idx], copies[right[right_idx]])
            np.add.at(link_counts, right[right_idx], copies[left[left_idx]])
            batch_rows = np.concatenate([left, right])
            roots = find_local_roots(batch_rows, left_idx, len(left) + right_idx)
            edges.append(np.stack([batch_rows, roots])[:, batch_rows != roots])
    roots = find_local_roots(nodes, *np.hstack(edges))
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _iter_candidate_batches(
    tile: pa.Table, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of probe and indexed row positions that cover all pairs in each cell."""

    def batch_by_cell(
        rows: np.ndarray, cells: np.ndarray, side_col: str
    ) -> dict[int, list[np.ndarray]]:
        selected = np.flatnonzero(tile[side_col].to_numpy()[rows])
        selected = selected[np.argsort(cells[selected], kind="stable")]
        cell_ids, starts = np.unique(cells[selected], return_index=True)
        groups = zip(cell_ids, np.split(rows[selected], starts[1:]))
        return {
            cell: np.split(group, range(batch_size, len(group), batch_size))
            for cell, group in groups
        }

    probed_cells = tile["cells"].combine_chunks()
    probe_rows = pc.list_parent_indices(probed_cells).to_numpy()
    probes_by_cell = batch_by_cell(
        probe_rows, probed_cells.flatten().to_numpy(), "is_left"
    )
    indexed_by_cell = batch_by_cell(
        np.arange(len(tile)), tile["home"].to_numpy(), "is_right"
    )
    for cell, indexed_batches in indexed_by_cell.items():
        yield from product(probes_by_cell.get(cell, ()), indexed_batches)


def _count_ground_truth_links(
    nodes_df: DataFrame, sample_df: DataFrame, index: MultiIndex, threshold: float
) -> np.ndarray:
    """Count a bounded sample's links by brute force, binned by the slack needed to find them."""
    sample = sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
    queries_by_dim = {
        matrix.shape[1]: matrix for _, matrix in _group_by_dimension(sample)
    }

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                batch["embedding"], _MAX_BATCH_ENTRIES
            ):
                copies = batch["copies"][batch_slice].to_numpy()
                for rows, matrix in _group_by_dimension(
                    batch["embedding"][batch_slice]
                ):
                    if (queries := queries_by_dim.get(matrix.shape[1])) is not None:
                        yield _count_links_by_step(
                            matrix, copies[rows], queries, index, threshold
                        )

    step_counts = (
        nodes_df.select("embedding", "copies")
        .mapInArrow(count_links, "step long, links long")
        .groupBy("step")
        .agg(F.sum("links").alias("links"))
        .toArrow()
    )
    link_counts = np.bincount(
        step_counts["step"].to_numpy(), step_counts["links"].to_numpy(), minlength=1
    )
    # Exclude each sampled vector's match with itself.
    link_counts[0] = max(0, link_counts[0] - len(sample))
    return link_counts


def _count_links_by_step(
    vectors: np.ndarray,
    copies: np.ndarray,
    queries: np.ndarray,
    index: MultiIndex,
    threshold: float,
) -> pa.RecordBatch:
    is_link = _cosine_similarities(vectors, queries) >= threshold
    rows = np.flatnonzero(is_link.any(axis=1))
    columns = np.flatnonzero(is_link.any(axis=0))
    vector_idx, query_idx = np.nonzero(is_link[np.ix_(rows, columns)])
    linked_vectors = np.vstack([vectors[rows], queries[columns]])
    slacks = index.slack_to_meet(linked_vectors, vector_idx, len(rows) + query_idx)
    link_counts = np.bincount(
        np.ceil(slacks / _SLACK_STEP).astype(np.int64), copies[rows[vector_idx]]
    )
    steps = np.flatnonzero(link_counts)
    return pa.record_batch(
        {"step": steps, "links": link_counts[steps].astype(np.int64)}
    )


def _tune_slack(
    index: MultiIndex, true_link_counts: np.ndarray, target_recall: float
) -> MultiIndex:
    """Return the index with enough slack to reach ``target_recall`` on the ground-truth links.

    ``true_link_counts`` is the histogram returned by :func:`_count_ground_truth_links`.
    """
    cumulative_counts = np.cumsum(true_link_counts)
    steps = int(
        np.searchsorted(cumulative_counts, target_recall * cumulative_counts[-1])
    )
    return replace(index, slack=max(index.slack, steps * _SLACK_STEP))


def _estimate_recall(
    degrees_df: DataFrame, eval_df: DataFrame, num_true_links: int
) -> float:
    if not num_true_links:
        return 1.0
    found_links_df = degrees_df.join(broadcast(eval_df.select("node")), "node").agg(
        F.sum("n_links")
    )
    return min(1.0, found_links_df.first()[0] / num_true_links)


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and a float64 matrix of vectors for each embedding dimension."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        values = embeddings.take(rows).flatten().to_numpy().astype(np.float64)
        yield rows, values.reshape(len(rows), length)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = rescale_vectors(left)
    right = rescale_vectors(right)
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    )
