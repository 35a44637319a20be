"""Toxicity scores from a weighted finite-state grammar of abusive clauses.

A clause's weight is the sum over its attacks of the lexicon weight times the grammar's factors for
target, negation and reported speech. Labels are used to extend and reweight the lexicon, and to
calibrate the mapping from a document's total clause weight to a probability.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from math import log
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    ifnull,
    lit,
)

from threatflow.llm.abuse_grammar import INSULT, VIOLENCE, WORD_CLASSES, build_grammar
from threatflow.llm.arrays import sorted_distinct
from threatflow.llm.batches import with_arrow_columns, iter_batch_slices, sanitize_text
from threatflow.llm.boosting import sigmoid
from threatflow.llm.clauses import (
    STEM_LENGTHS,
    STEM_WILDCARD,
    find_attacks,
    match_terms,
    tokenize,
)
from threatflow.llm.samples import labelled_sample
from threatflow.llm.transducers import Transducer
from threatflow.session import materialize

SEED_LEXICON = {
    word: 1.0 for word, name in WORD_CLASSES.items() if name in (INSULT, VIOLENCE)
}

# The log-odds intercept and the coefficients of the two features in :func:`_calibration_features`.
_DEFAULT_CALIBRATION = (-4.0, 2.5, 1.5)
# Strength of the prior weights relative to the labels, as a pseudo-count of documents.
_PRIOR_DOCUMENTS = 2.0
_MIN_WEIGHT = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Word and stem weights, and calibration coefficients. The defaults need no training labels."""

    lexicon: Mapping[str, float] = field(default_factory=SEED_LEXICON.copy)
    calibration: tuple[float, float, float] = _DEFAULT_CALIBRATION


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.3
) -> DataFrame:
    """Score the toxicity of each full ``text`` in one pass, with no shuffle.

    - ``score``: the probability that the text is toxic.
    - ``predicted``: 1 if the score is at least ``threshold``, otherwise 0.
    - ``clauses``: the evidence, as each matched clause's lowercase ``words`` and ``weight``.

    Text that is null, empty or has no matched clause gets the model's minimum score. Duplicate rows
    are each scored. Existing columns with the three output names are overwritten, and all others
    are preserved. Empty input returns an empty result.
    """
    grammar = build_grammar()
    terms = pa.array(list(model.lexicon), pa.string())
    weights = np.array(list(model.lexicon.values()))

    def score(texts: pa.Array) -> dict[str, Any]:
        words = tokenize(texts)
        word_ids, term_ids = match_terms(words.vocabulary, terms)
        word_weights = np.bincount(word_ids, weights[term_ids], len(words.vocabulary))
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        evidence = np.zeros(len(texts))
        clauses: list[list[dict[str, Any]]] = [[] for _ in evidence]
        for clause in find_attacks(words, word_ids, grammar):
            weight = word_weights[clause.attacks] @ clause.factors
            evidence[clause.text] += weight
            clause_text = " ".join(vocabulary[words.ids[clause.words]])
            clauses[clause.text].append({"words": clause_text, "weight": weight})
        scores = sigmoid(
            (_calibration_features(evidence, words.counts) * model.calibration).sum(
                axis=1
            )
        )
        return {
            "score": scores,
            "predicted": 1 * (scores >= threshold),
            "clauses": clauses,
        }

    schema = "score double, predicted int, clauses array<struct<words: string, weight: double>>"
    return with_arrow_columns(docs, schema, score, sanitize_text())


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000
) -> ToxicityModel:
    """Train a model on the ``labels.toxic`` values of at most ``max_rows`` documents.

    Spark counts the sample's words and stems, and selects those significantly associated with toxic
    documents. Only matches of those terms are collected to the driver to fit their weights.
    Returns the default model unless the sample has both a toxic and a clean example.
    """
    sample = materialize(
        labelled_sample(docs, labels, "toxic", max_rows).withColumn(
            "text", sanitize_text()
        )
    )
    terms = [*SEED_LEXICON, *_select_candidate_terms(sample)]
    grammar = build_grammar()
    term_array = pa.array(terms)
    matches = with_arrow_columns(
        sample,
        "n_words long, terms array<int>, exposures array<double>",
        lambda texts: _compute_term_exposures(texts, term_array, grammar),
        col("text"),
    )
    table = matches.drop("text").toArrow().sort_by("doc_id")
    is_toxic = table["label"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel()
    doc_indices = pc.list_parent_indices(table["terms"]).to_numpy()
    term_ids = pc.list_flatten(table["terms"]).to_numpy()
    exposures = pc.list_flatten(table["exposures"]).to_numpy()
    prior = np.array([SEED_LEXICON.get(term, 0.0) for term in terms])
    weights = _fit_weights(doc_indices, term_ids, exposures, is_toxic, prior)
    weights[weights < _MIN_WEIGHT] = 0
    evidence = np.bincount(doc_indices, weights[term_ids] * exposures, len(table))
    return ToxicityModel(
        {term: weight for term, weight in zip(terms, weights.tolist()) if weight},
        _calibrate(
            _calibration_features(evidence, table["n_words"].to_numpy()), is_toxic
        ),
    )


def _calibration_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build each text's features: an intercept, log-scaled evidence and log-scaled density."""
    density = 100 * evidence / (100 + n_words)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(density)]
    )


def _select_candidate_terms(sample: DataFrame) -> list[str]:
    """Select words and stems that occur mostly in toxic documents, by a likelihood-ratio test."""
    word_counts = materialize(
        sample.select("label", "text")
        .mapInArrow(_count_document_frequencies, "word string, toxic long, clean long")
        .filter(~col("word").isin(*WORD_CLASSES))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    vocab_size, total_toxic, total_clean = word_counts.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not total_toxic or not total_clean:
        return []
    stems = (
        expr(
            f"if(length(word) >= {length}, left(word, {length}) || '{STEM_WILDCARD}', NULL)"
        )
        for length in STEM_LENGTHS
    )
    terms = explode(array_compact(array("word", *stems)))
    toxic, clean = col("toxic"), col("clean")
    expected_rate = (toxic + clean) / (total_toxic + total_clean)
    log_ratio = toxic * F.log(toxic / (expected_rate * total_toxic)) + ifnull(
        clean * F.log(clean / (expected_rate * total_clean)), lit(0.0)
    )
    candidates = (
        word_counts.select(terms.alias("term"), toxic, clean)
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter((toxic > clean) & (toxic * total_clean > clean * total_toxic))
        .filter(log_ratio > log(vocab_size))
    )
    return sorted(row.term for row in candidates.collect())


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents that contain each word, per batch slice."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            words = tokenize(batch["text"][batch_slice])
            word_doc_pairs = sorted_distinct(words.ids << 32 | words.owners)
            is_toxic = batch["label"][batch_slice].to_numpy(zero_copy_only=False)[
                word_doc_pairs & 0xFFFFFFFF
            ]
            toxic, clean = (
                np.bincount(word_doc_pairs[mask] >> 32, minlength=len(words.vocabulary))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"word": words.vocabulary, "toxic": toxic, "clean": clean}
            )


def _compute_term_exposures(
    texts: pa.Array, terms: pa.Array, grammar: Transducer
) -> dict[str, Any]:
    """Return each text's word count, matched attack terms and summed grammar factors per term."""
    words = tokenize(texts)
    word_ids, term_ids = match_terms(words.vocabulary, terms)
    terms_by_word = defaultdict(list)
    for word, term in zip(word_ids.tolist(), term_ids.tolist()):
        terms_by_word[word].append(term)
    exposures_by_text = [Counter() for _ in range(len(texts))]
    for clause in find_attacks(words, word_ids, grammar):
        for word, factor in zip(clause.attacks.tolist(), clause.factors.tolist()):
            for term in terms_by_word[word]:
                exposures_by_text[clause.text][term] += factor
    return {
        "n_words": words.counts,
        "terms": [list(exposures) for exposures in exposures_by_text],
        "exposures": [list(exposures.values()) for exposures in exposures_by_text],
    }


def _fit_weights(
    doc_indices: np.ndarray,
    term_ids: np.ndarray,
    exposures: np.ndarray,
    is_toxic: np.ndarray,
    prior: np.ndarray,
    iterations: int = 300,
) -> np.ndarray:
    """Fit a noisy-OR model by expectation-maximisation: any one attack can make a document toxic.

    A document with evidence e is clean with probability exp(-e). Terms compete to explain the toxic
    documents, so a word that only co-occurs with real insults (for example, in many duplicates of
    one text) is down-weighted.
    """
    weights = np.full(len(prior), 0.1)
    leak_rate = 0.01
    total_exposures = np.bincount(term_ids, exposures, len(prior)) + _PRIOR_DOCUMENTS
    for _ in range(iterations):
        contributions = weights[term_ids] * exposures
        evidence = leak_rate + np.bincount(doc_indices, contributions, len(is_toxic))
        posterior_scale = is_toxic / -np.expm1(-evidence)
        expected_counts = np.bincount(
            term_ids, contributions * posterior_scale[doc_indices], len(prior)
        )
        weights = np.maximum(
            (expected_counts + _PRIOR_DOCUMENTS * prior) / total_exposures, 1e-12
        )
        leak_rate = max(leak_rate * posterior_scale.mean(), 1e-6)
    return weights


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, iterations: int = 200
) -> tuple[float, ...]:
    """Fit a logistic regression by coordinate descent, L2-regularised towards the defaults.

    All coefficients except the intercept are constrained to be non-negative.
    """
    prior = np.array(_DEFAULT_CALIBRATION)
    coefficients = prior.copy()
    for _ in range(iterations):
        for index, feature in enumerate(features.T):
            predicted = sigmoid(features @ coefficients)
            gradient = (
                feature @ (predicted - is_toxic) + coefficients[index] - prior[index]
            )
            hessian = feature**2 @ (predicted * (1 - predicted)) + 1
            coefficients[index] -= np.clip(gradient / hessian, -0.5, 0.5)
            coefficients[1:] = np.maximum(coefficients[1:], 0)
    return tuple(coefficients.tolist())
