"""Test mixed-language identification on three synthetic languages."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    table,
    add_conflicting_columns,
)
from tests.support import rows
from threatflow.llm import language


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    training_rows = [
        (0, prose(rng, 200, lang), lang) for lang in SYLLABLES for _ in range(10)
    ]
    invalid_rows = [
        (1, None, "dd"),
        (2, "123", "ee"),
        (None, prose(rng, 900, "bb"), None),
    ]
    return language.train_language_model(
        table(spark, "documents", training_rows + invalid_rows)
    )


def collect_language_predictions(spark, model, texts):
    return (
        language.identify_languages(documents(spark, texts), model)
        .sort("doc_id")
        .collect()
    )


def test_training_skips_languages_without_alphabetic_text(model):
    assert model.languages == ("aa", "bb", "cc")


def test_recovers_mixture_proportions(spark, model):
    rng = random.Random(2)
    mixtures = [
        {"bb": 300},
        {"cc": 210, "aa": 90},
        {"aa": 150, "bb": 90, "cc": 60},
        {"aa": 3},
    ]
    texts = [
        " ".join(prose(rng, n, lang) for lang, n in mixture.items())
        for mixture in mixtures
    ]
    for mixture, row in zip(
        mixtures, collect_language_predictions(spark, model, texts)
    ):
        proportions = {
            lang: num_words / sum(mixture.values())
            for lang, num_words in mixture.items()
        }
        assert dict(row.languages) == pytest.approx(proportions, abs=0.02)
        assert [entry.lang for entry in row.languages] == list(mixture)
        assert (row.lang_pred, row.score) == pytest.approx(
            tuple(row.languages[0]), abs=0.01
        )


def test_penalty_ignores_single_foreign_word_but_not_trailing_passage(spark, model):
    rng = random.Random(3)
    long_text = prose(rng, 400_000)
    texts = [f"{prose(rng, 80)} schwung", f"{long_text} {prose(rng, 20_000, 'cc')}"]
    actual = [
        list(dict(row.languages))
        for row in collect_language_predictions(spark, model, texts)
    ]
    assert actual == [["aa"], ["aa", "cc"]]


def test_scripts_without_spaces_are_weighted_by_length(spark):
    rng = random.Random(5)

    def random_unspaced_text(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    han = "山川日月水火木人"
    thai = "กขคงจฉชซ"
    training_rows = [
        (0, random_unspaced_text(han, 900), "hh"),
        (1, random_unspaced_text(thai, 900), "tt"),
    ]
    training_rows += [(2, prose(rng, 900), "aa")]
    model = language.train_language_model(table(spark, "documents", training_rows))
    texts = [
        f"{prefix} {prose(rng, 25)}"
        for prefix in (random_unspaced_text(han, 200), random_unspaced_text(thai, 500))
    ]
    assert [
        dict(row.languages) for row in collect_language_predictions(spark, model, texts)
    ] == [pytest.approx({lang: 0.8, "aa": 0.2}, abs=0.02) for lang in ("hh", "tt")]


def test_select_mixture_matches_exhaustive_subset_search():
    rng = np.random.default_rng(4)
    penalty = language.LanguagePenalty()

    def penalised_log_likelihood(likelihoods, subset):
        proportions = np.full(len(subset), 1 / len(subset))
        for _ in range(200):
            proportions *= (
                likelihoods[subset,] / (proportions @ likelihoods[subset,])
            ).mean(axis=1)
        cost = (len(subset) - 1) * penalty.of(likelihoods.shape[1])
        return np.log(proportions @ likelihoods[subset,]).sum() - cost

    true_labels = [rng.choice(4, 60, p=rng.dirichlet([0.3] * 4)) for _ in range(40)]
    doc_likelihoods = [
        0.01 + 0.96 * np.eye(4, dtype=np.float32)[:, labels] for labels in true_labels
    ]
    word_likelihoods = language.WordLikelihoods(
        np.hstack(doc_likelihoods), np.ones(2_400, np.float32), np.full(40, 60)
    )
    mixtures = language.select_mixture(word_likelihoods, penalty)
    subsets = [
        subset for size in range(1, 5) for subset in combinations(range(4), size)
    ]
    for likelihoods, proportions in zip(doc_likelihoods, mixtures.T):
        best_score = max(
            penalised_log_likelihood(likelihoods, subset) for subset in subsets
        )
        assert penalised_log_likelihood(
            likelihoods, tuple(np.flatnonzero(proportions))
        ) == pytest.approx(best_score, abs=0.01)


def test_filters_out_non_alphabetic_text_and_unknown_scripts(spark, model):
    texts = [None, "", " \n", "12 ½ !", "только кириллица", "KAKI, Tono!"]
    actual = [
        (row.lang_pred, round(row.score, 1))
        for row in collect_language_predictions(spark, model, texts)
    ]
    assert actual == [("und", 0)] * 4 + [("aa", 0.3), ("aa", 1)]
    predictions_df = language.identify_languages(documents(spark, texts), model)
    assert rows(language.filter_by_language(predictions_df), "doc_id") == [(5,)]
    assert language.filter_by_language(predictions_df, wanted=["bb"]).isEmpty()


def test_handles_duplicate_rows_conflicting_columns_and_empty_inputs(spark, model):
    docs_df = add_conflicting_columns(
        table(spark, "documents", [(None, "kaki")] * 2), "score", "lang_pred"
    )
    result_df = language.identify_languages(docs_df, model)
    assert rows(result_df, "doc_id", "lang_pred") == [(None, "aa")] * 2
    assert_conflicting_columns_preserved(result_df)
    assert language.identify_languages(docs_df.limit(0), model).isEmpty()
    empty_model = language.train_language_model(docs_df.limit(0))
    assert (
        rows(language.identify_languages(docs_df, empty_model), "lang_pred")
        == [("und",)] * 2
    )


def test_supports_hundreds_of_languages_and_breaks_ties_by_name(spark):
    rng = random.Random(6)
    word_by_lang = {
        f"l{n:03}": "".join(rng.choices("abcdefghijklmnop", k=12)) for n in range(300)
    }
    training_rows = [
        (0, f"{word} " * 5, lang)
        for lang, word in {**word_by_lang, "twin": word_by_lang["l007"]}.items()
    ]
    model = language.train_language_model(table(spark, "documents", training_rows))
    assert len(model.languages) == 301 and len(model.gains) < 301 * 60
    predictions = collect_language_predictions(
        spark, model, [f"{word} " * 9 for word in word_by_lang.values()]
    )
    assert [row.lang_pred for row in predictions] == list(word_by_lang)
    assert predictions[7].score == pytest.approx(0.5, abs=0.01)


def test_proportions_match_reference_implementation(spark):
    rng = random.Random(7)
    training_texts = {lang: prose(rng, 300, lang) for lang in SYLLABLES}
    training_texts["ab"] = f"{prose(rng, 250)} {prose(rng, 50, 'bb')}"
    model = language.train_language_model(
        table(
            spark,
            "documents",
            [(0, text, lang) for lang, text in training_texts.items()],
        )
    )

    def extract_ngrams(word):
        padded = f" {word} "
        grams = (
            padded[start : start + n]
            for n in (1, 2, 3, 4)
            for start in range(len(padded) - n + 1)
        )
        return [gram for gram in grams if gram.strip()]

    ngram_counts = {
        lang: Counter(g for word in t.split() for g in extract_ngrams(word))
        for lang, t in training_texts.items()
    }

    def compute_likelihoods(word):
        log_probs = np.zeros(len(ngram_counts))
        for gram in extract_ngrams(word):
            freqs = np.array(
                [counts[gram] / counts.total() for counts in ngram_counts.values()]
            )
            log_probs += (
                np.log(
                    0.98 * freqs
                    + 0.02 * (freqs.sum() + 2**-18) / (len(ngram_counts) + 1)
                )
                / 4
            )
        return 0.995 * np.exp(log_probs) / np.exp(log_probs).sum() + 0.005 / len(
            ngram_counts
        )

    def fit_mixture(word_likelihoods, subset):
        proportions = np.full(len(subset), 1 / len(subset))
        likelihoods = word_likelihoods[:, subset]
        for _ in range(500):
            proportions *= (likelihoods.T / (likelihoods @ proportions)).mean(axis=1)
        cost = (len(subset) - 1) * (
            1.5 * math.log1p(len(word_likelihoods)) + 0.01 * len(word_likelihoods)
        )
        langs = [list(ngram_counts)[index] for index in subset]
        return np.log(likelihoods @ proportions).sum() - cost, list(
            zip(langs, proportions)
        )

    texts = [
        " ".join(prose(rng, 40, lang) for lang in mixture.split())
        for mixture in ("aa", "bb cc cc")
    ]
    subsets = [
        list(subset) for size in range(1, 5) for subset in combinations(range(4), size)
    ]
    for text, row in zip(texts, collect_language_predictions(spark, model, texts)):
        word_likelihoods = np.array(
            [compute_likelihoods(word) for word in text.split()]
        )
        _, best_mixture = max(
            fit_mixture(word_likelihoods, subset) for subset in subsets
        )
        assert dict(row.languages) == pytest.approx(dict(best_mixture), abs=0.002)
