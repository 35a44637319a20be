"""Tests for the conversation trie against an in-memory reference. All chat turns are synthetic."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, table, add_conflicting_columns
from tests.support import rows, sha256_hex
from threatflow.llm import digests, prefix_trie
from threatflow.llm.prefix_trie import build_trie, nodes_with_turns
from threatflow.llm.time_forward import SpillingQueue
from threatflow.session import run_concurrently


def reference_trie(turns, turnless=()):
    turns_by_conv = defaultdict(list, {conv_id: [] for conv_id in turnless})
    for conv_id, turn, role, text in turns:
        turns_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    nodes = {}
    endings = []
    children = defaultdict(dict)
    for conv_id in sorted(turns_by_conv.keys() - {None}):
        node_key = next(iter(nodes), (conv_id, 0))
        nodes.setdefault(node_key, {"parent": None, "members": 0, "chars": 0})[
            "members"
        ] += 1
        for depth, (*_, role, text) in enumerate(sorted(turns_by_conv[conv_id]), 1):
            new_node = {"parent": node_key[0], "members": 0, "chars": len(text)}
            node_key = children[node_key].setdefault((role, text), (conv_id, depth))
            nodes.setdefault(node_key, new_node)["members"] += 1
        endings.append((conv_id, *node_key))
    for node_key, node in reversed(nodes.items()):
        child_nodes = [nodes[child] for child in children[node_key].values()]
        node["children"] = len(child_nodes)
        node["leaves"] = sum(child["leaves"] for child in child_nodes) or 1
        node["saved"] = (node["members"] - 1) * node["chars"] + sum(
            c["saved"] for c in child_nodes
        )
    return (
        sorted((*node_key, *node.values()) for node_key, node in nodes.items()),
        endings,
    )


def assert_trie_matches_reference(trie, turns, turnless=()):
    assert (rows(trie.nodes), rows(trie.endings)) == reference_trie(turns, turnless)


def generate_conversations(rng, count):
    return [
        (
            conv_id,
            turn,
            "ab"[turn % 2],
            rng.choices(["hi", "é?", "no", "x" * 30], [9, 3, 2, 1])[0],
        )
        for conv_id in rng.sample(range(-count, count), count)
        for turn in range(rng.randint(1, 7))
    ]


def test_trie_with_spilling_queues_matches_reference_across_shard_sizes(spark):
    turns = generate_conversations(random.Random(1), 300)
    turns_df = table(spark, "conversations", random.Random(2).sample(turns, len(turns)))

    def make_check(shard_turns):
        return lambda: assert_trie_matches_reference(
            build_trie(turns_df, None, shard_turns, 5), turns
        )

    run_concurrently(spark, *map(make_check, (None, 1, 10**6)))


def test_shard_size_is_bounded_for_long_and_heavily_duplicated_conversations(
    spark, monkeypatch
):
    long_convs = [
        (conv_id, turn, "a", str(turn))
        for conv_id in (1000, 1001)
        for turn in range(4500)
    ]
    duplicates = [
        (conv_id, turn, "a", "hi") for conv_id in range(2000, 4000) for turn in range(2)
    ]
    turns = [
        *generate_conversations(random.Random(3), 100),
        *long_convs,
        (1001, 4200, "b", "aside"),
        *duplicates,
    ]
    captured_nodes = []
    original_subtree_totals = prefix_trie.subtree_totals

    def spy_subtree_totals(nodes, *args):
        captured_nodes.append(nodes)
        return original_subtree_totals(nodes, *args)

    monkeypatch.setattr(prefix_trie, "subtree_totals", spy_subtree_totals)
    assert_trie_matches_reference(
        build_trie(table(spark, "conversations", turns)), turns
    )
    shard_sizes = rows(
        captured_nodes[0].groupBy("shard_depth", "shard_node").count(), "count"
    )
    assert max(shard_sizes) <= (1.1 * len(turns) ** 0.5,)


def test_handles_edge_case_rows(spark):
    turns = [
        (conv_id, 0, None, text) for conv_id, text in enumerate(EDGE_CASE_TEXTS)
    ] + [
        (None, 0, "a", "of no conversation"),
        *[(10, 3, "a", "twice")] * 2,
        (11, None, "a", "twice"),
        (11, -5, "a", "twice"),
        *(
            (12, None, role, text)
            for role, text in (("b", "a"), ("a", "z"), ("a", "twice"))
        ),
        (13, 0, "at", "wice"),
        *((conv_id, 0, "a", "long " * 400_000) for conv_id in (2**63 - 1, -(2**63))),
    ]
    conv_ids_df = table(spark, "conversations", [(99,), (10,), (None,)])
    trie = build_trie(
        add_conflicting_columns(table(spark, "conversations", turns), "n_convs"),
        conv_ids_df,
    )
    assert_trie_matches_reference(trie, turns, turnless=[99])


def test_empty_input_yields_empty_trie(spark):
    assert_trie_matches_reference(build_trie(table(spark, "conversations", [])), [])


@pytest.mark.parametrize("capacity", [1, 7, 600])
def test_spilling_queue_matches_heapq_and_removes_spill_files(tmp_path, capacity):
    rng = random.Random(4)
    queue = SpillingQueue(str(tmp_path), capacity)
    heap = []
    max_spill_files = 0
    for step in range(2000):
        entry = (step + rng.randrange(3 * capacity), rng.randint(-(2**63), 2**63 - 1))
        queue.push(entry)
        heapq.heappush(heap, entry)
        max_spill_files = max(max_spill_files, len(list(tmp_path.iterdir())))
        expected = [
            heapq.heappop(heap) for _ in range(sum(entry < (step,) for entry in heap))
        ]
        assert list(queue.pop_before((step,))) == expected
    queue.close()
    assert max_spill_files and not list(tmp_path.iterdir())


def test_large_groups_are_hashed_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(digests, "_MEMBERS_PER_PIECE", 4)
    groups = {
        size: random.Random(size).sample(range(-500, 500), size)
        for size in (1, 4, 5, 8, 99)
    }
    pairs = [(size, member) for size, members in groups.items() for member in members]
    actual = digests.compute_member_digests(
        spark.createDataFrame(pairs, "g int, m long"), ["g"], "m", "sum"
    )
    assert rows(actual) == [
        (g, sha256_hex(",".join(map(str, sorted(m))))) for g, m in groups.items()
    ]


def test_conversations_can_be_reconstructed_from_trie_nodes(spark):
    turns = generate_conversations(random.Random(5), 120)
    turns += [(500, 1, "a", "hi")] * 3 + [
        (500, None, None, None),
        (500, 1, "a", "b" * 100_000),
    ]
    turns_df = table(spark, "conversations", turns + [(None, 0, "a", "lost")])
    trie = build_trie(turns_df)
    nodes_df = nodes_with_turns(trie, add_conflicting_columns(turns_df))
    nodes = rows(nodes_df, "conv_id", "depth", "parent_conv_id", "role", "text")
    nodes_by_key = {(conv_id, depth): rest for conv_id, depth, *rest in nodes}
    assert len(nodes_by_key) == len(nodes) < len(turns) / 2

    reconstructed = defaultdict(list)
    expected = defaultdict(list)
    for conv_id, node_conv_id, end_depth in rows(trie.endings):
        for depth in range(end_depth, 0, -1):
            node_conv_id, role, text = nodes_by_key[node_conv_id, depth]
            reconstructed[conv_id].insert(0, (role, text))
        assert nodes_by_key[node_conv_id, 0] == [None, None, None]
    normalized = (
        (c, -1 if turn is None else turn, r or "", text or "")
        for c, turn, r, text in turns
    )
    for conv_id, _, role, text in sorted(normalized):
        expected[conv_id].append((role, text))
    assert reconstructed == expected
