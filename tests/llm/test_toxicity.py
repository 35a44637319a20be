"""Tests for grammar-based toxicity scoring. All insults and threats are synthetic and target nobody."""

from __future__ import annotations

import math
import random
from itertools import groupby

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
)
from tests.support import rows
from threatflow.llm.abuse_grammar import ATTACK, WORD, WORD_CLASSES, build_grammar
from threatflow.llm.queries import read_table
from threatflow.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from threatflow.llm.transducers import Arc, Transducer

GRAMMAR = build_grammar()

# Expected total attack weight for each text, calculated by hand.
EXPECTED_WEIGHTS = {
    "Take out the trash.": 1,
    "You are an IDIOT!": 3,
    "You’re a total moron": 4.5,
    "you stupid fool": 6,
    "No, you idiot": 3,
    "Du bist ein Trottel": 3,
    "You are not an idiot.": 0.15,
    "I don't think you are a fool": 0.15,
    "They said, “you are an idiot”": 0.3,
    'The sign read "you idiot"': 0.9,
    "They said nothing. You 'idiot'": 3,
    "I will hurt you": 5,
    "ich werde dich töten": 5,
    "I will never hurt you": 0.25,
    "This may hurt you": 1.25,
    "I will kill the process": 0,
    "Thank you. Scunthorpe is lovely": 0,
    "I will hang your coat": 0,
    "We will shoot your wedding": 0,
    "I will kill your family": 5,
    "Take out your trash": 0.1,
    "Your mother is a clown": 3,
    "Shut your stupid face": 3,
    "No you are an idiot": 3,
    "No I will hurt you": 5,
    "You are no fool": 0.15,
    "I said you are an idiot": 3,
    'We already told them "you idiot"': 3,
    "I was told you are an idiot": 0.3,
    "I never said you are an idiot": 0.3,
    "I will kill\nyou": 5,
    "Time to kill\n\nYou can wait here": 0,
}


def test_clauses_are_weighted_by_target_negation_and_reported_speech(spark):
    scored = rows(
        score_toxicity(documents(spark, EXPECTED_WEIGHTS)),
        "text",
        "clauses",
        "predicted",
    )
    actual = {
        text: sum(clause["weight"] for clause in clauses) for text, clauses, _ in scored
    }
    assert actual == pytest.approx(EXPECTED_WEIGHTS)
    assert all(flag == (EXPECTED_WEIGHTS[text] > 1) for text, _, flag in scored)


def test_trained_model_classifies_unambiguous_clauses_correctly(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    model = train_toxicity_model(
        *(read_table(spark, corpus_dir, n) for n in ("documents", "labels"))
    )
    expected = {
        text: int(weight > 1)
        for text, weight in EXPECTED_WEIGHTS.items()
        if not 0.2 < weight < 3
    }
    assert (
        dict(
            rows(score_toxicity(documents(spark, expected), model), "text", "predicted")
        )
        == expected
    )


def test_scores_match_brute_force_path_enumeration(spark):
    rng = random.Random(3)
    words = [*sorted(WORD_CLASSES)[::5], *["you", "fool", "ka", "."] * 9]
    texts = [" ".join(rng.choices(words, k=rng.randrange(30))) for _ in range(200)]

    def reference_score(text):
        clauses = (
            [WORD_CLASSES.get(word, WORD) for word in c.split()]
            for c in text.split(".")
        )
        evidence = sum(
            weight for clause in clauses for _, weight in paths(GRAMMAR, clause)
        )
        density = 100 * evidence / (100 + len(text.split()))
        return 1 / (
            1 + math.exp(4 - 2.5 * math.log1p(evidence) - 1.5 * math.log1p(density))
        )

    scores = dict(rows(score_toxicity(documents(spark, texts)), "text", "score"))
    assert scores == pytest.approx({text: reference_score(text) for text in texts})


def test_reports_matched_clause_at_end_of_long_text(spark):
    text = f"{prose(random.Random(1), 400_000)}.\nWell, you utter fool! Goodbye."
    (row,) = score_toxicity(documents(spark, [text])).drop("text").collect()
    assert (row.predicted, row.clauses) == (1, [("well , you utter fool", 4.5)])


def test_clause_with_many_attacks_is_scored_in_linear_time(spark):
    (row,) = (
        score_toxicity(documents(spark, ["fool ka " * 30_000]))
        .select("clauses")
        .collect()
    )
    assert row.clauses[0].weight == 30_000


def paths(transducer, symbols, state=0):
    """Yield the output and weight of every path through the transducer for the input symbols."""
    if not symbols:
        yield "", transducer.finals[state]
        return
    for arc in transducer.arcs[state][symbols[0]]:
        for output, weight in paths(transducer, symbols[1:], arc.to):
            yield arc.writes + output, arc.weight * weight


@pytest.mark.parametrize("seed", range(10))
def test_composition_matches_applying_transducers_sequentially(seed):
    rng = random.Random(seed)

    def random_arcs(*_):
        return [Arc(rng.choice("ab"), rng.randrange(3), rng.random()) for _ in range(2)]

    first, second = (
        Transducer.from_rule("ab", 0, random_arcs, lambda _: rng.random())
        for _ in range(2)
    )
    expected = [
        sum(
            first_weight * second_weight
            for intermediate, first_weight in paths(first, "abba")
            for output, second_weight in paths(second, intermediate)
            if output[position] == "a"
        )
        for position in range(4)
    ]
    assert first.compose(second).weights_of("a", "abba") == pytest.approx(expected)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([WORD, WORD, WORD, *sorted(set(WORD_CLASSES.values()))]))
)
def test_collapsing_consecutive_plain_words_preserves_weights(clause):
    collapsed = [
        tag for tag, run in groupby(clause) for tag in ([tag] if tag == WORD else run)
    ]
    weights = [
        list(filter(None, GRAMMAR.weights_of(ATTACK, tags)))
        for tags in (clause, collapsed)
    ]
    assert weights[0] == pytest.approx(weights[1])


def test_training_learns_new_insults_without_overfitting_to_duplicates(spark):
    rng = random.Random(2)

    def make_abusive_text(suffixes):
        insults = (f"zorg{rng.choice(suffixes)}" for _ in range(3))
        return " ".join(f"{prose(rng, 30)} {insult}." for insult in insults)

    train_texts = [
        make_abusive_text("aeiou") if n % 8 == 0 else prose(rng, 90) for n in range(400)
    ]
    train_texts += [f"{make_abusive_text('a')} harmless bystander"] * 30
    labels = [
        (n, None, int(n % 8 == 0 or n >= 400 or n == 1))
        for n in range(len(train_texts))
    ]
    model = train_toxicity_model(
        documents(spark, train_texts), table(spark, "labels", labels)
    )

    texts = [
        make_abusive_text("xyz"),
        prose(rng, 90),
        "harmless bystander",
        "not zorga",
        "you utter idiot",
    ]
    predicted = rows(
        score_toxicity(documents(spark, texts), model), "doc_id", "predicted"
    )
    assert [flag for _, flag in predicted] == [1, 0, 0, 0, 1]


def test_handles_edge_cases_duplicates_conflicting_columns_and_empty_input(spark):
    docs = table(spark, "documents", [(None, "ka"), *enumerate(EDGE_CASE_TEXTS)] * 2)
    docs = add_conflicting_columns(docs, "score", "clauses")
    for labels in ([], [(0, None, 1), (1, None, None)]):
        assert (
            train_toxicity_model(docs, table(spark, "labels", labels))
            == ToxicityModel()
        )
    model = train_toxicity_model(docs, table(spark, "labels", [(0, 0, 1), (1, 0, 0)]))
    scored = score_toxicity(docs, model)
    ((score, count),) = rows(scored.groupBy("score").count())
    assert 0 < score < 0.3 and count == docs.count()
    assert_conflicting_columns_preserved(scored)
    assert score_toxicity(docs.limit(0)).isEmpty()
