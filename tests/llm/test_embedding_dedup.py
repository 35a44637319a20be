"""Test the multi-index and embedding linking against brute-force search on random vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import (
    reference_connected_components,
    table,
    add_conflicting_columns,
)
from tests.support import rows
from threatflow.llm.embedding_dedup import (
    IndexSettings,
    link_embeddings,
    route_to_tiles,
)
from threatflow.llm.linking import find_local_roots
from threatflow.llm.multi_index import fit_multi_index


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = unit(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def linked(spark, vectors, **settings):
    embeddings_df = table(spark, "embeddings", enumerate(vectors.tolist()))
    return rows(link_embeddings(embeddings_df, 0.95, IndexSettings(**settings)))


def brute_force_adjacency(vectors):
    return (unit(vectors) @ unit(vectors).T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_traversal_probes_exactly_the_nearest_cells_in_order():
    points = unit(np.random.default_rng(1).standard_normal((1_500, 17)))
    index = fit_multi_index(points, codewords=12, cosine=0.95, target_recall=0.95)
    row_ids, cells = index.visits(points)
    first_distances, second_distances = index.excess_distances(points)
    cell_distances = (
        first_distances[:, :, None] + second_distances[:, None, :]
    ).reshape(len(points), -1)
    for row_id, distances in enumerate(cell_distances):
        nearest_cells = np.argsort(distances)[: (distances <= index.slack).sum()]
        assert cells[row_ids == row_id].tolist() == nearest_cells.tolist()
    assert len(cells) < 0.1 * cell_distances.size


@pytest.mark.parametrize("target", [0.6, 0.99])
def test_recall_at_threshold_meets_target_and_is_reported(spark, target):
    rng = np.random.default_rng(2)
    base = unit(rng.standard_normal((1_000, 64)))
    vectors = np.vstack(
        [base, rotate_vectors(rng, base, 0.9501), rotate_vectors(rng, base, 0.9499)]
    )
    actual = linked(spark, vectors, target_recall=target, cell_rows=8, audit_rows=3_000)
    link_counts = np.array([row[1] for row in actual])
    true_counts = brute_force_adjacency(vectors).sum(axis=1)
    assert (link_counts <= true_counts).all()
    assert link_counts.sum() / true_counts.sum() == pytest.approx(actual[0][4])
    assert target <= actual[0][4] <= target + 0.2


def test_search_widens_when_codebooks_overestimate_recall(spark):
    rng = np.random.default_rng(4)
    # The codebooks see the 64-dim near-duplicates reduced to 8 dims, where they are uncorrelated.
    near_duplicates = np.tile(rng.standard_normal((150, 64)), (2, 1))
    near_duplicates[:, :8] += 0.01 * rng.standard_normal(
        (300, 8)
    ) - near_duplicates.reshape(300, 8, 8).sum(axis=1)
    vectors = near_duplicates.tolist() + rng.standard_normal((400, 8)).tolist()
    embeddings_df = table(spark, "embeddings", enumerate(vectors))
    actual = rows(
        link_embeddings(embeddings_df, 0.95, IndexSettings(cell_rows=4, audit_rows=300))
    )
    assert sum(n_links for _, n_links, *_ in actual[:300]) >= 0.95 * 300
    assert actual[0][4] >= 0.99


@pytest.mark.parametrize(
    "limits", [{}, {"tile_pairs": 64 * 64}, {"block_values": 1_024}]
)
def test_link_counts_are_exact_for_large_cluster_split_into_tiles(spark, limits):
    rng = np.random.default_rng(3)
    background = unit(rng.standard_normal((500, 32)))
    cluster = rotate_vectors(rng, np.tile(background[0], (260, 1)), 0.98)
    chain = [background[1]]
    for _ in range(30):
        chain.append(rotate_vectors(rng, chain[-1], 0.97))
    vectors = rng.permutation(
        np.vstack([background, cluster, cluster[:40], 7 * np.array(chain)])
    )
    adjacency = brute_force_adjacency(vectors)
    components = reference_connected_components(len(vectors), np.argwhere(adjacency))
    assert linked(spark, vectors, target_recall=1.0, tile_rows=64, **limits) == [
        (vec_id, adjacency[vec_id].sum(), component, vec_id == component, 1.0)
        for vec_id, component in enumerate(components)
    ]


def collect_tile_routes(spark, vectors, index, **settings):
    embeddings_df = table(spark, "embeddings", enumerate(vectors.tolist()))
    points_df = embeddings_df.selectExpr("vec_id AS node", "1L AS copies", "embedding")
    return (
        route_to_tiles(points_df, index, IndexSettings(**settings))
        .drop("embedding")
        .toPandas()
    )


def test_vector_is_routed_once_per_block_with_all_forward_probes(spark):
    vectors = unit(np.random.default_rng(5).standard_normal((3_000, 64)))
    index = fit_multi_index(vectors, codewords=28, cosine=0.95, target_recall=0.99)
    routes = collect_tile_routes(spark, vectors, index)
    row_ids, cells = index.visits(vectors)
    is_forward_probe = cells >= cells[np.searchsorted(row_ids, row_ids)]
    probes = routes.explode("cells")
    expected = zip(row_ids[is_forward_probe], cells[is_forward_probe])
    assert sorted(zip(probes["node"], probes["cells"])) == sorted(expected)
    assert not routes.duplicated(["node", "block"]).any()
    assert len(routes) < min(2 * len(vectors), len(probes) / 4)


def test_skewed_cell_is_split_into_bounded_tiles(spark):
    rng = np.random.default_rng(6)
    background = unit(rng.standard_normal((500, 16)))
    index = fit_multi_index(background, codewords=4, cosine=0.95, target_recall=0.9)
    cluster = rotate_vectors(rng, np.tile(background[0], (2_000, 1)), 0.999999)
    routes = collect_tile_routes(spark, cluster, index, tile_pairs=200 * 200)
    side_counts = routes.groupby(["block", "tile"])[["is_left", "is_right"]].sum()
    assert (side_counts["is_left"] * side_counts["is_right"]).sum() == 2_000**2
    assert side_counts.to_numpy().max() < 300


def test_find_local_roots_merges_duplicate_nodes():
    nodes = np.array([9, 5, 7, 5, 3, 8])
    assert find_local_roots(nodes, np.array([0, 3]), np.array([1, 4])).tolist() == [
        3,
        3,
        7,
        3,
        3,
        8,
    ]


def test_handles_edge_case_vectors_duplicate_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ]
    records = [
        *enumerate(invalid_vectors * 2),
        (20, [3, 4]),
        (20, [3, 4]),
        (None, [3e300, 4e300]),
    ]
    records += [
        (21, [3e-300, 4e-300]),
        (22, [3, 4, 0]),
        (23, [-3, -4]),
        (24, [2]),
        (25, [5]),
    ]
    result_df = link_embeddings(
        add_conflicting_columns(table(spark, "embeddings", records), "kept")
    )
    assert rows(result_df, "vec_id", "n_links", "component_id") == [
        (None, 3, 20),
        *((vec_id, 0, vec_id) for vec_id in range(12)),
        *[(20, 3, 20), (20, 3, 20), (21, 3, 20)],
        *[(22, 0, 22), (23, 0, 23), (24, 1, 24), (25, 1, 24)],
    ]


def test_similarity_threshold_is_inclusive(spark):
    embeddings_df = table(
        spark, "embeddings", [(1, [1, 0, 0, 0, 0]), (2, [19, 6, 1, 1, 1])]
    )
    result_df = link_embeddings(embeddings_df, 0.95, IndexSettings(target_recall=1.0))
    assert rows(result_df, "vec_id", "component_id") == [(1, 1), (2, 1)]


def test_empty_input_returns_empty_result(spark):
    assert link_embeddings(table(spark, "embeddings", [])).isEmpty()
