"""Test the prefix filter and Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, md5, unhex

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    reference_connected_components,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import configured, rows
from threatflow.llm import bundles
from threatflow.llm.jaccard_join import (
    drop_near_duplicates,
    partition_into_blocks,
    jaccard_components,
)
from threatflow.llm.linking import TILE_KEY, into_tiles
from threatflow.llm.shingles import PrefixFilter
from threatflow.session import run_concurrently

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_jaccard_join(texts, width, threshold):
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    edges = [
        (left, right)
        for left, right in combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[left] & shingle_sets[right]))
        and Fraction(overlap, len(shingle_sets[left] | shingle_sets[right]))
        >= Fraction(str(threshold))
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(shingle_sets))
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            reference_connected_components(len(shingle_sets), edges),
            degrees,
        )
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randrange(2)] = prose(
            rng, rng.randrange(2), "bb"
        ).split()
    return " ".join(words)


@settings(max_examples=1_500, deadline=None)
@given(
    st.integers(1, 100),
    st.integers(0, 30),
    st.integers(0, 30),
    st.lists(st.sampled_from([1, 5, 6, 10, 11, 20]), min_size=1, max_size=3),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_a_signature(
    percent, num_left_only, num_right_only, level_choices, seed
):
    threshold = Fraction(percent, 100)
    rng = np.random.default_rng(seed)
    if threshold == 1:
        num_shared = num_left_only + 1
        num_left_only = 0
        num_right_only = 0
    else:
        num_shared = max(
            1, ceil((num_left_only + num_right_only) * threshold / (1 - threshold))
        )
    sides = rng.permutation(
        [0] * num_shared + [1] * num_left_only + [2] * num_right_only
    )
    shingles = np.sort(rng.integers(2**64, size=len(sides), dtype=np.uint64))
    # Worst case for the prefix filter: the shingles unique to either set sort first.
    levels = np.where(
        sides == 0,
        rng.choice(level_choices, len(sides)),
        rng.choice([0, min(level_choices)]),
    )
    right_signatures, left_signatures = (
        PrefixFilter(threshold).signatures(
            shingles[sides != side], levels[sides != side]
        )
        for side in (1, 2)
    )
    assert set(right_signatures) & set(left_signatures)


def test_frequent_shingles_match_only_in_combination_and_signature_count_is_linear():
    rng = np.random.default_rng(1)
    prefix_filter = PrefixFilter(Fraction(9, 10))
    left, right = np.sort(rng.integers(1, 2**64, size=(2, 20_000), dtype=np.uint64))
    left[0] = right[0] = 0
    for level, should_match in ((1, True), (6, False), (11, False)):
        signatures = [
            prefix_filter.signatures(shingles, np.full(20_000, level))
            for shingles in (left, right)
        ]
        assert bool(set(signatures[0]) & set(signatures[1])) == should_match
        assert 2_000 < len(signatures[0]) < 20_000


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_matches_brute_force_on_clusters_chains_and_shared_passages(
    spark, width, threshold
):
    rng = random.Random(width)
    passage = prose(rng, 60)
    original = prose(rng, 120)
    texts = [apply_random_edits(rng, original, rng.randrange(9)) for _ in range(130)]
    texts += [f"{passage} {prose(rng, rng.randrange(20), 'cc')}" for _ in range(100)]
    texts += [prose(rng, rng.randrange(1, 4)) for _ in range(60)] + [
        prose(rng, 150, "cc")
    ]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [
        *EDGE_CASE_TEXTS * 2,
        original.upper(),
        original.replace(" ", "\t\n"),
        "É",
        "é",
        "ONE",
    ]
    rng.shuffle(texts)
    docs_df = documents(spark, texts)
    expected = brute_force_jaccard_join(texts, width, threshold)

    def check(count_links):
        result_df = jaccard_components(
            docs_df, width, threshold, count_links, 9_000, tile_shingles=16_000
        )
        columns = RESULT_COLUMNS[: 3 + count_links]
        assert rows(result_df, *columns) == [row[: len(columns)] for row in expected]

    run_concurrently(
        spark, lambda: check(count_links=False), lambda: check(count_links=True)
    )


def test_texts_sharing_rare_shingles_by_chance_are_not_bundled(spark, monkeypatch):
    rng = random.Random(2)
    member_dfs = []
    original_members = bundles._members

    def spy_members(*args):
        member_dfs.append(original_members(*args))
        return member_dfs[-1]

    # Use a vocabulary so small that nearly every shingle occurs in several texts.
    word_lists = [[f"w{rng.randrange(28)}" for _ in range(262)] for _ in range(400)]
    # The near-duplicates are just short enough to get a sketch of half the length.
    texts = [" ".join(words) for words in word_lists] + [
        " ".join(words[:-14]) for words in word_lists[:10]
    ]
    monkeypatch.setattr(bundles, "_members", spy_members)
    result_df = jaccard_components(documents(spark, texts), 3, 0.9)
    assert rows(result_df, *RESULT_COLUMNS[:3]) == [
        row[:3] for row in brute_force_jaccard_join(texts, 3, 0.9)
    ]
    assert member_dfs[0].count() == 20


def test_templated_texts_are_compared_at_most_once_per_ordered_pair(spark, monkeypatch):
    rng, tile_dfs = random.Random(1), []

    def render_template():
        return " ".join(
            f"w{n}" + "x" * (n % 10 == 0) * rng.randrange(3) for n in range(100)
        )

    def spy_into_tiles(*args):
        tile_dfs.append(into_tiles(*args))
        return tile_dfs[-1]

    texts = [render_template() for _ in range(700)]
    monkeypatch.setattr(bundles, "into_tiles", spy_into_tiles)
    result_df = jaccard_components(
        documents(spark, texts), 3, 0.9, tile_shingles=40_000
    )
    assert rows(result_df, *RESULT_COLUMNS[:3]) == [
        row[:3] for row in brute_force_jaccard_join(texts, 3, 0.9)
    ]
    pair_count_expr = expr("count_if(is_left) * count_if(NOT is_left) AS meetings")
    pair_counts = rows(
        tile_dfs[0].groupBy("anchor", *TILE_KEY).agg(pair_count_expr), "meetings"
    )
    assert 0 < sum(count for (count,) in pair_counts) <= len(texts) ** 2


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def numbered_words(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    long_text = numbered_words("c", 200_000)
    texts = [
        numbered_words("a", 102),
        numbered_words("a", 92),
        numbered_words("b", 102),
        numbered_words("b", 91),
    ]
    texts += [
        long_text,
        f"{long_text} {numbered_words('d', 10_000)}",
        f"{long_text} {numbered_words('e', 30_000)}",
    ]
    actual = rows(
        jaccard_components(documents(spark, texts), 3, 0.9), *RESULT_COLUMNS[:3]
    )
    assert actual == [row[:3] for row in brute_force_jaccard_join(texts, 3, 0.9)]
    assert [component for _, _, component in actual] == [0, 0, 2, 3, 4, 4, 6]


def test_deduplicates_across_partitions_and_batches_with_one_shuffle(spark, capsys):
    texts_df = spark.range(0, 900, numPartitions=6).selectExpr(
        "string(sign(id % 3) * id) AS text"
    )
    blocks_df = partition_into_blocks(
        texts_df.withColumn("text_key", unhex(md5("text"))), 16
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        assert rows(blocks_df, "text") == rows(texts_df.distinct())
    blocks_df.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("Exchange") == 1


def test_tiles_are_bounded_and_cover_each_pair_once(spark):
    records = [
        ("hot", node, is_left, 1) for node in range(400) for is_left in (True, False)
    ]
    records += [("one-sided", 1, True, 1)]
    members_df = spark.createDataFrame(
        records, "name string, node long, is_left boolean, weight long"
    )
    tiles_df = into_tiles(members_df, ["name"], 50)
    assert (
        max(count for (count,) in rows(tiles_df.groupBy(*TILE_KEY).count(), "count"))
        < 150
    )
    left_df = tiles_df.filter("is_left")
    right_df = tiles_df.filter("NOT is_left").withColumnRenamed("node", "to")
    pairs_df = left_df.join(right_df, ["name", *TILE_KEY]).select("node", "to")
    assert pairs_df.count() == pairs_df.distinct().count() == 400 * 400


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    records = [
        (7, "a b"),
        (3, "A B"),
        (3, "A B"),
        (None, "a b"),
        (None, "c"),
        (8, None),
        (9, ""),
    ]
    docs_df = add_conflicting_columns(
        table(spark, "documents", records), "component_id", "text_key"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, "c"),
        (3, "A B"),
        (8, None),
        (9, ""),
    ]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
