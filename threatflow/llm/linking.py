"""Shared helpers for near-duplicate detection: tiled comparison and connected components.

Each candidate group is compared in tiles of bounded size. A tile emits only one edge per matched
row, pointing to its local root, so a cluster of n near-duplicates never produces n * n rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, when

from threatflow.operators.graphs import connected_components
from threatflow.operators.skew import skew_join
from threatflow.session import materialize

TILE_KEY = ("left_block", "right_block")


def into_tiles(
    df: DataFrame, group_cols: Sequence[str], block_weight: int
) -> DataFrame:
    """Replicate rows into tiles so that each left-right pair in a group shares exactly one tile.

    ``df`` must have ``node``, ``weight`` and ``is_left`` columns. Each side of a group is hashed
    into blocks with a total weight of about ``block_weight``, and the ``TILE_KEY`` columns identify
    a pair of blocks. Groups with an empty side are dropped.
    """
    weight = col("weight")
    block_counts_df = (
        df.groupBy(*group_cols)
        .agg(
            ceil(F.sum(when(col("is_left"), weight)) / block_weight).alias("lefts"),
            ceil(F.sum(when(~col("is_left"), weight)) / block_weight).alias("rights"),
        )
        .filter("lefts > 0 AND rights > 0")
    )
    return (
        skew_join(df, block_counts_df, group_cols)
        .withColumn("own", expr("pmod(xxhash64(node), if(is_left, lefts, rights))"))
        .withColumn(
            "other", expr("explode(sequence(0L, if(is_left, rights, lefts) - 1))")
        )
        .withColumn("left_block", expr("if(is_left, own, other)"))
        .withColumn("right_block", expr("if(is_left, other, own)"))
        .drop("lefts", "rights", "own", "other", "weight")
    )


def find_local_roots(nodes: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component. ``src`` and ``dst`` index ``nodes``."""
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(unique_nodes))
    src, dst = inverse[src], inverse[dst]
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return unique_nodes[roots[inverse]]


def label_components(members: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the minimum id in the connected component of each member's ``node``.

    A member with a null node forms a singleton component. ``component_id`` is null only if every id
    in the component is null.
    """
    non_null_df = members.filter("node IS NOT NULL")
    assigned_df = materialize(
        skew_join(
            non_null_df, connected_components(edges), ["node"], "left"
        ).withColumn("component", coalesce("component", "node"))
    )
    component_ids_df = assigned_df.groupBy("component").agg(
        F.min(id_column).alias("component_id")
    )
    singletons_df = members.filter("node IS NULL").withColumn(
        "component_id", col(id_column)
    )
    return (
        skew_join(assigned_df, component_ids_df, ["component"])
        .drop("component")
        .unionByName(singletons_df)
    )
