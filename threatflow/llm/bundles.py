"""Verify Jaccard similarity join candidates in tasks of bounded size.

Sets that share a signature are grouped into a bundle keyed by the signature's anchor, the smallest
node with that signature. Near-duplicates share many signatures but few anchors, so their shingles
are replicated to only a few bundles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
)

from threatflow.llm.arrays import lengths_to_offsets, lengths_to_row_indices
from threatflow.llm.linking import TILE_KEY, into_tiles, find_local_roots
from threatflow.llm.packing import unpack
from threatflow.llm.shingles import PrefixFilter
from threatflow.operators.skew import skew_join
from threatflow.session import materialize

# Fixed per-row overhead when sizing a tile, measured in shingles.
_ROW_SHINGLES = 512
# Signatures shared by up to this many sets are prefiltered pairwise. Above it, all sets are bundled.
_PAIRED_HOLDERS = 32


def find_spanning_edges(
    sets: DataFrame, prefix_filter: PrefixFilter, tile_shingles: int
) -> DataFrame:
    """Return ``(node, root)`` edges with the same connected components as the similarity graph.

    Each chunk of a bundle is first verified together with the bundle's anchor. Members connected
    to the anchor need not be compared with each other, so a dense cluster of any size takes linear
    work. Only the unconnected members of multi-chunk bundles are then compared with the rest.
    """
    shingles_df = sets.where("shared IS NOT NULL").select(
        "node", "n_shingles", "shared"
    )

    def verify_tiles(members: DataFrame, *tile_keys: str) -> DataFrame:
        return (
            skew_join(members, shingles_df, ["node"])
            .groupBy("anchor", *tile_keys)
            .applyInArrow(
                lambda rows: _find_tile_components(rows, prefix_filter),
                "anchor long, node long, root long",
            )
        )

    members = _members(sets, prefix_filter)
    chunk_counts = members.groupBy("anchor").agg(
        ceil(F.sum("weight") / tile_shingles).alias("pieces")
    )
    bundles = skew_join(members, chunk_counts, ["anchor"])
    chunk_id_expr = "array(pmod(xxhash64(anchor, node), pieces))"
    chunks = bundles.selectExpr(
        "anchor",
        "node",
        "false AS is_left",
        f"explode(if(node = anchor, sequence(0L, pieces - 1), {chunk_id_expr})) AS piece",
    )
    chunk_edges = materialize(verify_tiles(chunks, "piece"))
    split_members = bundles.where("pieces > 1 AND node != anchor").drop("pieces")
    with_roots = split_members.join(
        chunk_edges.where("root = anchor"), ["anchor", "node"], "left"
    )
    unresolved = _merge_overlapping_bundles(
        with_roots.selectExpr("anchor", "node", "weight", "root IS NULL AS is_stray")
    )
    tiles = _build_tiles(unresolved.where("is_stray"), unresolved, tile_shingles)
    return chunk_edges.union(verify_tiles(tiles, *TILE_KEY)).drop("anchor")


def counted_links(
    sets: DataFrame, prefix_filter: PrefixFilter, tile_shingles: int
) -> DataFrame:
    """Return edges like :func:`find_spanning_edges`, with partial neighbour counts in ``links``.

    A node's ``links`` sum to the total ``copies`` of its neighbours. Every pair is verified, in the
    first bundle that contains both nodes.
    """
    members = _members(sets, prefix_filter)
    anchors = members.groupBy("node").agg(collect_list("anchor").alias("anchors"))
    shingles_df = sets.select("node", "n_shingles", "shared", "copies").join(
        anchors, "node"
    )
    return (
        skew_join(_build_tiles(members, members, tile_shingles), shingles_df, ["node"])
        .withColumn("anchors", expr("filter(anchors, earlier -> earlier < anchor)"))
        .groupBy("anchor", *TILE_KEY)
        .applyInArrow(
            lambda rows: _count(rows, prefix_filter), "node long, root long, links long"
        )
    )


def _members(sets: DataFrame, prefix_filter: PrefixFilter) -> DataFrame:
    """Return each bundle member's ``node`` and ``weight``. Any two similar sets share a bundle."""
    postings = sets.select(
        "node", "n_shingles", "n_shared", explode("signatures").alias("sign")
    )
    anchors = (
        postings.groupBy("sign")
        .agg(F.min("node").alias("anchor"), count("*").alias("holders"))
        .where("holders > 1")
    )
    shared_postings = materialize(skew_join(postings, anchors, ["sign"]))
    is_rare = col("holders") <= _PAIRED_HOLDERS
    members = shared_postings.where(~is_rare).select("anchor", "node", "n_shared")
    members = members.union(
        _filter_to_candidate_pairs(shared_postings.where(is_rare), sets, prefix_filter)
    )
    weight = (col("n_shared") + _ROW_SHINGLES).alias("weight")
    return materialize(members.select("anchor", "node", weight).distinct())


def _filter_to_candidate_pairs(
    postings: DataFrame, sets: DataFrame, prefix_filter: PrefixFilter
) -> DataFrame:
    """Return both sets of each pair that shares a signature and passes the size and sketch filters.

    Without this prefilter, a whole text would be replicated to a bundle for every rare shingle it
    shares with an unrelated text, at a cost quadratic in its length.
    """
    sorted_members = sort_array(collect_list(struct("node", "n_shingles", "n_shared")))
    groups = (
        postings.groupBy("sign")
        .agg(sorted_members.alias("group"))
        .select("group")
        .distinct()
    )
    size_sum = col("one.n_shingles") + col("other.n_shingles")
    pairs = (
        groups.selectExpr("group", "group[0].node AS anchor", "explode(group) AS one")
        .selectExpr("anchor", "one", "explode(group) AS other")
        .where("one.node < other.node")
        .where(
            prefix_filter.is_similar(least("one.n_shared", "other.n_shared"), size_sum)
        )
        .groupBy("one", "other")
        .agg(F.min("anchor").alias("anchor"))
    )
    sketches = sets.where("sketch IS NOT NULL").select("node", "sketch")
    for side in ("one", "other"):
        pairs = skew_join(
            pairs.withColumn("node", col(side)["node"]), sketches, ["node"]
        )
        pairs = pairs.withColumnRenamed("sketch", f"{side}_sketch").drop("node")
    distance = _hamming_distance(col("one_sketch"), col("other_sketch"))
    max_overlap = shiftright(col("one.n_shared") + col("other.n_shared") - distance, 1)
    candidates = pairs.where(prefix_filter.is_similar(max_overlap, size_sum))
    return candidates.select("anchor", inline(array("one", "other"))).drop("n_shingles")


def _hamming_distance(left_sketch: Column, right_sketch: Column) -> Column:
    """Count the bits that differ after XOR-folding the longer sketch to the shorter one's length."""
    n_words = least(size(left_sketch), size(right_sketch))

    def xor_fold(sketch: Column, word_idx: Column) -> Column:
        indices = sequence(word_idx, size(sketch) - 1, n_words)
        return aggregate(indices, expr("0L"), lambda acc, i: acc.bitwiseXOR(sketch[i]))

    def add_word_distance(acc: Column, word_idx: Column) -> Column:
        return acc + bit_count(
            xor_fold(left_sketch, word_idx).bitwiseXOR(xor_fold(right_sketch, word_idx))
        )

    return aggregate(sequence(lit(0), n_words - 1), expr("0L"), add_word_distance)


def _merge_overlapping_bundles(members: DataFrame) -> DataFrame:
    """Return bundles with unconnected members, merging overlapping ones if that saves comparisons.

    Texts from the same template share many signatures without being similar, so they produce many
    bundles with nearly the same members. In the merged bundle, each pair is compared only once.
    """
    cost = expr("double(count_if(is_stray)) * count(*)")
    costs = members.groupBy("anchor").agg(cost.alias("cost")).where("cost > 0")
    unresolved = materialize(skew_join(members, costs, ["anchor"]))
    min_anchors = unresolved.groupBy("node").agg(F.min("anchor").alias("family"))
    merge_groups = materialize(
        skew_join(unresolved, min_anchors, ["node"])
        .groupBy("anchor", "cost")
        .agg(F.min("family").alias("family"))
    )
    assigned = skew_join(unresolved, merge_groups.drop("cost"), ["anchor"])

    def deduplicate_members(group_key: str, rows: DataFrame) -> DataFrame:
        return rows.groupBy(group_key, "node", "weight").agg(
            bool_or("is_stray").alias("is_stray")
        )

    merge_costs = (
        deduplicate_members("family", assigned)
        .groupBy("family")
        .agg(cost.alias("together"))
        .join(
            merge_groups.groupBy("family").agg(F.sum("cost").alias("apart")), "family"
        )
    )
    anchor = expr("if(together < apart, -1 - family, anchor)")
    reassigned = skew_join(assigned, merge_costs, ["family"]).withColumn(
        "anchor", anchor
    )
    return materialize(deduplicate_members("anchor", reassigned))


def _build_tiles(left: DataFrame, right: DataFrame, tile_shingles: int) -> DataFrame:
    both_sides = left.selectExpr("*", "true AS is_left").union(
        right.select(*left.columns, lit(False))
    )
    return into_tiles(both_sides, ["anchor"], tile_shingles)


class _Tile:
    """The sets compared in one task, sorted with left-side rows first."""

    def __init__(self, rows: pa.Table, prefix_filter: PrefixFilter) -> None:
        self.rows = rows.sort_by([("is_left", "descending"), ("node", "ascending")])
        self.nodes = self.rows["node"].to_numpy()
        self.is_left = self.rows["is_left"].to_numpy()
        self._is_similar = prefix_filter.is_similar
        self._sizes = self.rows["n_shingles"].to_numpy()
        self._bits = _to_bitsets(*unpack(self.rows["shared"], np.uint64))
        self._held = np.bitwise_count(self._bits).sum(axis=1, dtype=np.int64)

    def linked(self, row: int, is_candidate: np.ndarray) -> np.ndarray:
        """Return the indices of candidates similar to ``row``, skipping any ruled out by size."""
        size_sums = self._sizes + self._sizes[row]
        passes_size_filter = self._is_similar(
            np.minimum(self._held, self._held[row]), size_sums
        )
        candidates = np.flatnonzero(is_candidate & passes_size_filter)
        overlap = np.bitwise_count(self._bits[candidates] & self._bits[row]).sum(
            axis=1, dtype=np.int64
        )
        return candidates[self._is_similar(overlap, size_sums[candidates])]


def _find_tile_components(rows: pa.Table, prefix_filter: PrefixFilter) -> pa.Table:
    """Return the component ``root`` of each node connected to a smaller node within the tile.

    Left rows are compared with right rows; with no left rows, all pairs are compared. Pairs that
    are already connected are skipped. Rows flagged ``is_stray`` appear on both sides, so two such
    rows are compared only with the smaller node on the left.
    """
    tile = _Tile(rows, prefix_filter)
    roots = tile.nodes.copy()
    n_left = int(tile.is_left.sum())
    is_unconnected = (
        tile.rows["is_stray"].to_numpy() if n_left else np.zeros(len(rows), bool)
    )
    for row in range(n_left or len(rows) - 1):
        is_candidate = (roots != roots[row]) & ~(
            is_unconnected & (tile.nodes < tile.nodes[row])
        )
        is_candidate[: n_left or row] = False
        if len(neighbours := tile.linked(row, is_candidate)):
            roots_to_merge = np.append(roots[neighbours], roots[row])
            roots[np.isin(roots, roots_to_merge, kind="sort")] = roots_to_merge.min()
    edges = pa.table({"anchor": rows["anchor"], "node": tile.nodes, "root": roots})
    return edges.filter(roots != tile.nodes)


def _count(rows: pa.Table, prefix_filter: PrefixFilter) -> pa.Table:
    tile = _Tile(rows, prefix_filter)
    copies = tile.rows["copies"].to_numpy()
    anchors = tile.rows["anchors"]
    earlier_anchors = _to_bitsets(
        pc.list_flatten(anchors).to_numpy(),
        lengths_to_offsets(pc.list_value_length(anchors).to_numpy()),
    )
    adjacency = np.zeros((tile.is_left.sum(), len(rows)), bool)
    for row, is_neighbour in enumerate(adjacency):
        already_compared = (earlier_anchors & earlier_anchors[row]).any(axis=1)
        is_neighbour[
            tile.linked(
                row, ~tile.is_left & (tile.nodes > tile.nodes[row]) & ~already_compared
            )
        ] = True
    link_counts = copies[: len(adjacency)] @ adjacency
    link_counts[: len(adjacency)] += adjacency @ copies
    roots = find_local_roots(tile.nodes, *np.nonzero(adjacency))
    return pa.table({"node": tile.nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _to_bitsets(entries: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per entry found in multiple sets."""
    codes, _ = pd.factorize(entries)
    is_shared = np.bincount(codes) > 1
    entry_mask = is_shared[codes]
    bit_indices = (np.cumsum(is_shared) - 1)[codes[entry_mask]]
    n_words = int(is_shared.sum()) // 64 + 1
    bits = np.zeros((len(offsets) - 1) * n_words, np.uint64)
    word_indices = lengths_to_row_indices(np.diff(offsets))[entry_mask] * n_words + (
        bit_indices >> 6
    )
    np.add.at(bits, word_indices, np.uint64(1) << (bit_indices & 63).astype(np.uint64))
    return bits.reshape(-1, n_words)
