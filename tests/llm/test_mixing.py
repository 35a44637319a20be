"""Tests for source mixing: per-source targets and dependent rounding."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    spark_xxhash64,
    table,
    add_conflicting_columns,
)
from tests.support import rows
from threatflow.llm.mixing import assign_cyclic_weights, mix_sources, plan_mixture


def make_corpus(spark, sizes_by_source):
    source_size_pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    records = [
        (n, "w " * size, None, source)
        for n, (source, size) in enumerate(source_size_pairs)
    ]
    return table(spark, "documents", records)


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = make_corpus(
        spark, dict.fromkeys([None, "b", "B", "", "￿", "\N{PILE OF POO}"], [1, 1])
    )
    weights = dict(rows(assign_cyclic_weights(docs)))
    assert weights == {"": 1, "B": 2, "b": 3, "￿": 1, "\N{PILE OF POO}": 2, None: 3}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Source "b" exceeds its cap only after the excess from "c" is redistributed.
    docs = make_corpus(spark, {"a": [480], "b": [70], "c": [10], "d": [0], None: [140]})
    plan = plan_mixture(docs, assign_cyclic_weights(docs))
    targets = dict(rows(plan, "source", "target"))
    assert targets == pytest.approx(
        {"a": 460 / 3, "b": 210, "c": 30, "d": 0, None: 920 / 3}
    )
    assert rows(plan.where("source > 'a'"), "source", "copies") == [
        ("b", 3),
        ("c", 3),
        ("d", 0),
    ]


def test_short_documents_offset_rounding_error_of_long_documents_until_exhausted(
    spark, capsys
):
    rng = random.Random(1)
    sizes = {
        source: [rng.randint(1, 40) for _ in range(300)] + [1_000] for source in "bcdef"
    }
    docs = make_corpus(spark, sizes | {"a": [rng.randint(1, 40) for _ in range(900)]})
    weights = assign_cyclic_weights(docs)
    plan = plan_mixture(docs, weights, fan_in=8)
    is_short = "size * 301 <= source_size"
    source_totals = plan.groupBy("source", "target").agg(
        F.sum("taken"), expr(f"count(DISTINCT copies) FILTER (WHERE {is_short}) = 1")
    )
    for _, target, sampled_size, short_docs_exhausted in rows(source_totals):
        assert abs(sampled_size - target) < (1_000 if short_docs_exhausted else 25)
    assert plan.where("abs(copies - target / source_size) >= 1").isEmpty()
    assert rows(plan) == rows(plan_mixture(docs.repartition(5), weights, fan_in=8))
    reseeded_plan = plan_mixture(docs, weights, seed=1)
    assert rows(plan, "doc_id", "copies") != rows(reseeded_plan, "doc_id", "copies")
    plan.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = make_corpus(
        spark, dict.fromkeys(map(str, range(1_500)), [1, 2, 3, 3, 3, 3, 4, 5, 6])
    )
    plan = plan_mixture(docs, assign_cyclic_weights(docs, [1]), share=1.3, fan_in=3)
    for _, mean_copies in rows(plan.groupBy("size").agg(avg("copies"))):
        assert mean_copies == pytest.approx(1.3, abs=0.04)


def test_mixture_matches_plan_with_edge_cases_and_conflicting_columns(spark):
    edge_case_rows = [
        (None, "a b", None, None),
        (1, None),
        (2, " "),
        (3, "a", None, "x"),
    ] * 2
    regular_rows = [(n, f"text {n}", None, "xyz"[n % 3]) for n in range(10, 70)]
    long_rows = [(4, "w " * 500_000, None, "unweighted")]
    docs = add_conflicting_columns(
        table(spark, "documents", edge_case_rows + regular_rows + long_rows),
        "size",
        "target",
    )
    weights = assign_cyclic_weights(docs.where("source IS DISTINCT FROM 'unweighted'"))
    planned = Counter()
    for doc_id, copies in rows(
        plan_mixture(docs, weights, share=3e-4), "doc_id", "copies"
    ):
        planned[doc_id] += copies
    assert (planned[None], planned[1], planned[2], planned[3] % 2, planned[4]) == (
        6,
        0,
        0,
        0,
        0,
    )
    mixed = mix_sources(docs, weights, share=3e-4)
    assert mixed.columns == docs.columns
    assert Counter(doc_id for (doc_id,) in rows(mixed, "doc_id")) == planned
    assert_conflicting_columns_preserved(mixed)


@pytest.mark.parametrize("sizes", [{}, {"a": [0, 0]}])
def test_corpus_without_words_yields_empty_mixture(spark, sizes):
    docs = make_corpus(spark, sizes)
    assert mix_sources(docs, assign_cyclic_weights(docs)).isEmpty()


def test_rounding_matches_reference_pivotal_method(spark):
    docs = make_corpus(spark, {"a": [4] * 96})
    plan = rows(
        plan_mixture(docs, assign_cyclic_weights(docs), share=1.375), "unit", "copies"
    )
    probs = {unit: 0.375 for unit, _ in plan}
    pivot, *candidates = probs
    for candidate in candidates:
        total_prob = probs[pivot] + probs[candidate]
        gain, loss = (min(total_prob, 1) - probs[unit] for unit in (pivot, candidate))
        uniform = (spark_xxhash64(b"draw", pivot, candidate) % 2**64 >> 11) / 2**53
        winner, loser = (
            (pivot, candidate) if uniform * (gain + loss) < loss else (candidate, pivot)
        )
        probs[winner], probs[loser] = min(total_prob, 1), max(total_prob - 1, 0)
        pivot = loser if total_prob >= 1 else winner
    assert plan == [(unit, 1 + prob) for unit, prob in probs.items()]
