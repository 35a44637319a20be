"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from threatflow.functions.arrays import rows_of
from threatflow.operators.skew import skew_join
from threatflow.session import IterationMaterializer, materialize_iteration


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` id to every ``node`` that has an edge to a different ``neighbour``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020), with a new hash per iteration.
    Each node is mapped to its minimum-hash neighbour, then to the minimum-hash node among that
    neighbour and its own neighbours. A star contracts in one iteration and any other graph shrinks
    by a constant fraction, so the number of iterations is logarithmic and each is cheaper than the
    last. The per-iteration mappings are then composed in reverse order.
    """
    endpoints = ("node", "neighbour")
    symmetric_edges = rows_of(
        dict(zip(endpoints, map(col, order))) for order in (endpoints, endpoints[::-1])
    )
    mappings: list[DataFrame] = []
    materializer = IterationMaterializer()
    while True:
        edges = materializer.write(
            edges.filter("node != neighbour").select(symmetric_edges).distinct()
        )
        if mappings and edges.isEmpty():
            break
        node_key, neighbour_key = (
            expr(f"(xxhash64('{len(mappings)}', {e}) AS draw, {e} AS name)")
            for e in endpoints
        )
        nodes = edges.groupBy("node").agg(F.min(neighbour_key).alias("lowest"))
        first_hop = nodes.select("node", col("lowest.name").alias("component"))
        second_hop = nodes.select(
            "node", least(node_key, "lowest")["name"].alias("component")
        )
        mappings.append(materialize_iteration(_compose_mappings(first_hop, second_hop)))
        for _ in endpoints:
            edges = skew_join(edges, mappings[-1], ["node"]).selectExpr(
                "neighbour AS node", "component AS neighbour"
            )
    return reduce(
        lambda acc, mapping: _compose_mappings(mapping, acc), reversed(mappings)
    )


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Apply ``first``, then ``second``. Components missing from ``second`` are left unchanged."""
    second = second.selectExpr("node AS component", "component AS onward")
    return skew_join(first, second, ["component"], "left").selectExpr(
        "node", "coalesce(onward, component) AS component"
    )
