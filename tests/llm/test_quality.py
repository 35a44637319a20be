"""Tests for document statistics and boosted trees. Low-quality texts are corrupted clean texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import rows
from threatflow.llm import quality
from threatflow.llm.boosting import fit_forest, sigmoid
from threatflow.llm.samples import labelled_sample

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ACCEPT_ALL_MODEL = fit_forest(np.zeros((0, 1)), np.zeros(0, bool), [0])


def counted_by_hand(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aé#| \n\r\x85", "a b c d ", "a a a "])).map("".join)
    )
)
def test_statistics_match_python_reference(texts):
    stats = quality.document_statistics(pa.array(texts, pa.string()))
    assert list(zip(*(stats[name] for name in COUNT_COLUMNS))) == list(
        map(counted_by_hand, texts)
    )


def test_base_rules_at_threshold_boundaries(spark):
    def unique_words(count, prefix="w"):
        return " ".join(f"{prefix}{n}" for n in range(count))

    repeated = f"{unique_words(9, 'r')} gap {unique_words(9, 'r')}"
    texts = [
        unique_words(19),
        unique_words(20),
        f"{repeated} {unique_words(41)}",
        f"{repeated} {unique_words(40)}",
    ]
    scored = quality.score_quality(documents(spark, texts), ACCEPT_ALL_MODEL)
    assert rows(
        scored, "doc_id", "n_words", "n_repeat_words", "base_failed", "kept"
    ) == [
        (0, 19, 0, True, False),
        (1, 20, 0, False, True),
        (2, 60, 18, False, True),
        (3, 59, 18, True, False),
    ]


@pytest.fixture(scope="module")
def wavy():
    """Return features and labels that oscillate in each one, so monotonicity needs a constraint."""
    rng = np.random.default_rng(1)
    features = rng.random((3_000, 3))
    log_odds = np.sin(12 * features).sum(axis=1) + 3 * (features[:, 0] - features[:, 1])
    return features, rng.random(3_000) < sigmoid(2 * log_odds)


def test_score_is_monotonic_in_constrained_features(wavy):
    forest = fit_forest(*wavy, directions=[1, -1, 0])
    signs = [set(), set(), set()]
    for row in wavy[0][:100]:
        for feature, feature_signs in enumerate(signs):
            sweep = np.tile(row, (101, 1))
            sweep[:, feature] = np.linspace(0, 1, 101)
            feature_signs.update(
                np.sign(np.diff(forest.probabilities(sweep)).round(12))
            )
    assert signs == [{0, 1}, {0, -1}, {-1, 0, 1}]


def test_vectorized_scoring_matches_tree_traversal(wavy):
    forest = fit_forest(*wavy, directions=[1, -1, 0])

    def leaf_value(node, row):
        while forest.left[node] != node:
            is_above = row[forest.feature[node]] > forest.threshold[node]
            node = forest.right[node] if is_above else forest.left[node]
        return forest.value[node]

    log_odds = [
        forest.bias + sum(leaf_value(n, row) for n in forest.roots)
        for row in wavy[0][:50]
    ]
    assert forest.probabilities(wavy[0][:50]) == pytest.approx(
        sigmoid(np.array(log_odds))
    )


def test_rejects_unlabelled_low_quality_documents_despite_label_noise(spark):
    rng = random.Random(2)
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", "### ")]
    texts = [transforms[n % 5](prose(rng, rng.randint(30, 300))) for n in range(800)]
    labels = table(
        spark, "labels", [(n, int((n % 5 < 3) != (n % 41 == 0))) for n in range(600)]
    )
    docs = documents(spark, texts)
    model = quality.train_quality_model(docs, labels, max_rows=400)
    predictions = rows(
        quality.score_quality(docs.filter("doc_id >= 600"), model), "doc_id", "kept"
    )
    assert sum(kept == (doc_id % 5 < 3) for doc_id, kept in predictions) >= 197


def test_labelled_sample_is_bounded_and_skips_invalid_labels(spark):
    records = [(None, "a"), (1, "b"), (500, "c1"), *((n, f"c{n}") for n in range(500))]
    docs = table(spark, "documents", records)
    edge_case_labels = [
        (None, 1),
        (0, None),
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (500, 1),
        (999, 1),
    ]
    assert rows(
        labelled_sample(docs, table(spark, "labels", edge_case_labels), "quality", 9)
    ) == [(1, True, "c1")]
    labels = table(spark, "labels", [(n, n % 2) for n in range(500)])
    sample = rows(labelled_sample(docs, labels, "quality", 9))
    assert len(sample) == 9
    assert sample == rows(
        labelled_sample(docs.repartition(3), labels.repartition(5), "quality", 9)
    )


def test_handles_edge_cases_duplicates_conflicting_columns_and_empty_input(spark):
    long_text = prose(random.Random(3), 300_000)
    texts = [*EDGE_CASE_TEXTS, f"{long_text}\n{long_text[:500]}\n{long_text[:500]}"]
    docs = add_conflicting_columns(
        table(spark, "documents", [*enumerate(texts)] * 2), "kept", "n_words"
    )
    model = quality.train_quality_model(docs, table(spark, "labels", []))
    scored = quality.score_quality(docs, model).drop("text")
    expected = [
        (n, *counted_by_hand(text), text is texts[-1]) for n, text in enumerate(texts)
    ]
    assert rows(scored, "doc_id", *COUNT_COLUMNS, "kept") == sorted(expected * 2)
    assert_conflicting_columns_preserved(scored)
    assert quality.score_quality(docs.limit(0), model).isEmpty()
