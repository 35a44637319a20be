"""Language identification that treats each document as a mixture of languages.

Character n-grams give each word a likelihood per language. Expectation-maximisation (EM) estimates
the document's language proportions from these, and a language is included only if it increases the
log-likelihood by more than a penalty (based on Lui, Lau and Baldwin, 2014).
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from threatflow.llm.arrays import lengths_to_offsets, lengths_to_row_indices, row_sums
from threatflow.llm.batches import (
    SLICE_BYTES,
    with_arrow_columns,
    iter_batch_slices,
    sanitize_text,
)
from threatflow.llm.words import Words, as_characters, code_points, split_words

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Weights of the background distribution when smoothing n-gram and word probabilities.
_NGRAM_SMOOTHING = 0.02
_WORD_SMOOTHING = 0.005
# EM stops once the upper bound on the remaining log-likelihood gain per word is at most this.
_EM_TOLERANCE = 1e-4
# Matches roughly one word in scripts that are written without spaces.
_UNSPACED_WORD = r"[\p{Han}\p{Hiragana}\p{Katakana}]{1,2}|[\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}\p{Tibetan}]{1,5}"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed character n-gram model, stored as a sparse (CSR) bucket-by-language matrix.

    Attributes:
        offsets: start offset of each bucket's entries.
        columns: language index of each entry.
        gains: log-likelihood of each entry relative to a language where the n-gram is unseen.
    """

    languages: tuple[str, ...]
    offsets: np.ndarray
    columns: np.ndarray
    gains: np.ndarray

    @property
    def slice_bytes(self) -> int:
        """Bytes of text to score per slice, scaled to bound memory as the language count grows."""
        return max(8 * SLICE_BYTES // max(8, len(self.languages)), 1)

    def word_log_likelihoods(
        self, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return languages-by-words log-likelihoods and a mask of the words containing a letter.

        The log-likelihoods are defined up to an additive constant per word.
        """
        chunks = (
            self._of_some(vocabulary[batch_slice])
            for batch_slice in iter_batch_slices(vocabulary, self.slice_bytes)
        )
        word_scores, has_letter = map(np.concatenate, zip(*chunks))
        # Average over n-gram orders, since they all cover the same characters.
        return word_scores.T / _MAX_NGRAM_ORDER, has_letter

    def _of_some(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        buckets, offsets = _ngram_buckets(words)
        is_used = np.zeros(_NUM_BUCKETS + 1, bool)
        for order_buckets in buckets:
            is_used[order_buckets] = True
        used_buckets = np.flatnonzero(is_used)
        bucket_to_row = np.cumsum(is_used, dtype=np.int32) - 1
        sizes = self.offsets[used_buckets + 1] - self.offsets[used_buckets]
        rows = lengths_to_row_indices(sizes)
        entries = (
            np.arange(len(rows))
            + (self.offsets[used_buckets] - lengths_to_offsets(sizes)[:-1])[rows]
        )
        dense_gains = np.zeros((len(used_buckets), len(self.languages)), np.float32)
        dense_gains[rows, self.columns[entries]] = self.gains[entries]
        position_scores = sum(
            dense_gains.take(bucket_to_row[order_buckets], axis=0)
            for order_buckets in buckets
        )
        has_letter = row_sums(buckets[0] < _NUM_BUCKETS, offsets) > 0
        return np.add.reduceat(position_scores, offsets[:-1], axis=0), has_letter


@dataclass(frozen=True)
class LanguagePenalty:
    """Log-likelihood penalty for each additional language in a document of ``n`` words.

    Computed as ``per_log_word * log(1 + n) + per_word * n``. The first term avoids overfitting to
    noise in short texts. The second offsets small systematic model errors in long texts.
    """

    per_log_word: float = 1.5
    per_word: float = 0.01

    def of(self, word_counts: np.ndarray) -> np.ndarray:
        return self.per_log_word * np.log1p(word_counts) + self.per_word * word_counts


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train an n-gram model on the full ``text`` of each document, labelled by ``lang``.

    Each task counts n-grams in fixed-size tables that Spark then sums, so the model takes at most
    2 MB per language regardless of corpus size. Rows with a null text or language are ignored, and
    a language whose texts contain no letters is omitted.
    """
    labelled_df = docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    ngram_counts = (
        labelled_df.mapInArrow(_count_ngrams, "lang string, bucket int, ngrams long")
        .groupBy("lang", "bucket")
        .agg(F.sum("ngrams").alias("ngrams"))
        .groupBy("lang")
        .agg(collect_list(struct("bucket", "ngrams")).alias("counts"))
        .toArrow()
        .sort_by("lang")
    )
    lang_indices = (
        pc.list_parent_indices(ngram_counts["counts"]).to_numpy().astype(np.int32)
    )
    buckets, counts = (
        field.to_numpy() for field in pc.list_flatten(ngram_counts["counts"]).flatten()
    )
    ngram_probs = counts / np.bincount(lang_indices, counts)[lang_indices]
    # Smooth towards a shared background distribution so that unseen n-grams favour no language.
    background_probs = (
        np.bincount(buckets, ngram_probs)[buckets] + 1 / _NUM_BUCKETS
    ) / (len(ngram_counts) + 1)
    gains = np.log1p(
        (1 / _NGRAM_SMOOTHING - 1) * ngram_probs / background_probs
    ).astype(np.float32)
    sort_order = np.argsort(buckets, kind="stable")
    offsets = lengths_to_offsets(np.bincount(buckets, minlength=_NUM_BUCKETS + 1))
    return LanguageModel(
        tuple(ngram_counts["lang"].to_pylist()),
        offsets,
        lang_indices[sort_order],
        gains[sort_order],
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: LanguagePenalty = LanguagePenalty()
) -> DataFrame:
    """Add language predictions for each row's full ``text``, in one pass without a shuffle.

    - ``languages``: each selected ``lang`` with its ``share`` of the words, largest first. In
      scripts without spaces, such as Chinese or Thai, every few characters count as a word.
    - ``lang_pred``: the language with the largest share. Ties are broken by name, ascending.
    - ``score``: its share, times the probability that those words are in that language. Text in a
      script not seen in training scores about ``1 / len(model.languages)``.

    If the text is null or has no letters, or the model is empty, the result is ``und``, score 0 and
    no languages. Duplicate rows are preserved. Existing columns with these three names are
    overwritten, and all others are kept. Empty input returns an empty DataFrame.
    """
    return with_arrow_columns(
        docs,
        "lang_pred string, score double, languages array<struct<lang: string, share: double>>",
        lambda texts: _identify_batch(texts, model, penalty),
        sanitize_text(),
        slice_bytes=model.slice_bytes,
    )


def filter_by_language(
    predictions_df: DataFrame,
    min_score: float = 0.5,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language reaches ``min_score`` and is in ``wanted``, if given."""
    confident_df = predictions_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )
    return (
        confident_df
        if wanted is None
        else confident_df.filter(col("lang_pred").isin(*wanted))
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.replace_substring_regex(texts, _UNSPACED_WORD, r" \0 "))


def _ngram_buckets(vocabulary: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at each position for every n-gram order, and the word offsets.

    All non-letters map to a single boundary symbol, which may begin or end an n-gram. Positions
    where no valid n-gram starts get the sentinel bucket ``_NUM_BUCKETS``.
    """
    codepoints, offsets = code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(vocabulary), " ")
    )
    size = len(codepoints)
    is_letter = np.pad(
        np.strings.isalpha(as_characters(codepoints)), (0, _MAX_NGRAM_ORDER)
    )
    symbols = np.pad(codepoints, (0, _MAX_NGRAM_ORDER)) * is_letter
    hashes = np.ones(size, np.uint32)
    buckets = []
    for order in range(1, _MAX_NGRAM_ORDER + 1):
        hashes = (hashes + symbols[order - 1 :][:size]) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
        if order <= 2:
            is_valid = is_letter[:size] | is_letter[order - 1 :][:size]
        else:
            is_valid = is_valid & is_letter[order - 2 :][:size]
        buckets.append(
            np.where(is_valid, hashes >> np.uint32(32 - _BUCKET_BITS), _NUM_BUCKETS)
        )
    return buckets, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros(_NUM_BUCKETS + 1)
            for batch_slice in iter_batch_slices(texts):
                words = _tokenize(texts[batch_slice])
                buckets, offsets = _ngram_buckets(words.vocabulary)
                frequencies = np.repeat(
                    np.bincount(words.ids).astype(float), np.diff(offsets)
                )
                counts += sum(
                    np.bincount(order_buckets, frequencies, len(counts))
                    for order_buckets in buckets
                )
            nonzero_buckets = np.flatnonzero(counts[:_NUM_BUCKETS])
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero_buckets)),
                    "bucket": nonzero_buckets.astype(np.int32),
                    "ngrams": counts[nonzero_buckets].astype(np.int64),
                }
            )


def _identify_batch(
    texts: pa.Array, model: LanguageModel, penalty: LanguagePenalty
) -> dict[str, Any]:
    labels = np.array([*model.languages, UNDETERMINED], object)
    shares = np.zeros((len(labels), len(texts)))
    scores = np.zeros(len(texts))
    words = _tokenize(texts)
    log_likelihoods, has_letter = model.word_log_likelihoods(words.vocabulary)
    doc_word_keys = (words.owners << 32 | words.ids)[has_letter[words.ids]]
    unique_keys, frequencies = np.unique(doc_word_keys, return_counts=True)
    distinct_word_counts = np.bincount(unique_keys >> 32, minlength=len(texts))
    nonempty_docs = np.flatnonzero(distinct_word_counts)
    if model.languages and len(nonempty_docs):
        word_probs = _softmax(log_likelihoods)
        smoothed_probs = (1 - _WORD_SMOOTHING) * word_probs + _WORD_SMOOTHING / len(
            word_probs
        )
        likelihoods = smoothed_probs.take(unique_keys & 0xFFFFFFFF, axis=1)
        word_likelihoods = WordLikelihoods(
            likelihoods,
            frequencies.astype(np.float32),
            distinct_word_counts[nonempty_docs],
        )
        mixture = select_mixture(word_likelihoods, penalty)
        shares[:-1, nonempty_docs] = mixture
        scores[nonempty_docs] = mixture.max(axis=0) * _main_language_posterior(
            word_likelihoods, mixture
        )
    ranking = np.argsort(-shares.T, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares.T, ranking, axis=1)
    entries = pa.StructArray.from_arrays(
        [
            pa.array(labels[ranking[sorted_shares > 0]], pa.string()),
            sorted_shares[sorted_shares > 0].round(5),
        ],
        ["lang", "share"],
    )
    return {
        "lang_pred": np.where(
            sorted_shares[:, 0] > 0, labels[ranking[:, 0]], UNDETERMINED
        ),
        "score": scores.round(5).clip(0, 1),
        "languages": pa.ListArray.from_arrays(
            lengths_to_offsets((sorted_shares > 0).sum(axis=1)), entries
        ),
    }


class WordLikelihoods(NamedTuple):
    """Likelihoods of each document's distinct words, concatenated across a batch of documents.

    Attributes:
        likelihoods: a languages-by-words matrix.
        uses: frequency of each word within its document.
        counts: number of distinct words (matrix columns) per document.
    """

    likelihoods: np.ndarray
    uses: np.ndarray
    counts: np.ndarray

    def of(self, doc_mask: np.ndarray) -> WordLikelihoods:
        word_mask = np.repeat(doc_mask, self.counts)
        likelihoods = self.likelihoods.compress(word_mask, axis=1)
        return WordLikelihoods(likelihoods, self.uses[word_mask], self.counts[doc_mask])

    def total(self, word_values: np.ndarray | float) -> np.ndarray:
        """Sum ``word_values`` per document, weighted by word frequency."""
        return np.add.reduceat(
            word_values * self.uses,
            lengths_to_offsets(self.counts)[:-1],
            -1,
            np.float64,
        )

    def weighted(self, shares: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(
            shares.astype(np.float32), self.counts, axis=1
        )


def select_mixture(
    word_likelihoods: WordLikelihoods, penalty: LanguagePenalty
) -> np.ndarray:
    """Return a languages-by-documents matrix of proportions, with 0 for unselected languages.

    Languages are added in descending order of their share in the full mixture, and the subset with
    the highest penalised likelihood is selected. The full mixture's likelihood is an upper bound
    for every subset, so most documents stop early without fitting a second language.
    """
    num_languages = len(word_likelihoods.likelihoods)
    word_counts = word_likelihoods.total(1)
    full_shares, full_log_likelihoods = _fit_mixture_weights(
        word_likelihoods, np.ones((num_languages, len(word_counts)), bool)
    )
    upper_bound = full_log_likelihoods + _EM_TOLERANCE * word_counts
    rank = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    shares, best_scores = _fit_mixture_weights(word_likelihoods, rank == 0)
    for num_extra in range(1, num_languages):
        cost = num_extra * penalty.of(word_counts)
        can_improve = upper_bound - cost > best_scores
        if not can_improve.any():
            break
        candidate_shares, scores = _fit_mixture_weights(
            word_likelihoods.of(can_improve), rank[:, can_improve] <= num_extra
        )
        scores -= cost[can_improve]
        is_better = scores > best_scores[can_improve]
        improved_docs = np.flatnonzero(can_improve)[is_better]
        shares[:, improved_docs], best_scores[improved_docs] = (
            candidate_shares[:, is_better],
            scores[is_better],
        )
    return shares


def _fit_mixture_weights(
    word_likelihoods: WordLikelihoods, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each document's ``allowed`` languages and return the shares and log-likelihoods.

    Each iteration multiplies every share by an update factor. The likelihood is concave in the
    shares, so the log of the largest factor is an upper bound on the remaining gain per word.
    """
    shares = allowed / allowed.sum(axis=0)
    log_likelihoods = np.zeros(allowed.shape[1])
    active_docs = np.arange(len(log_likelihoods))
    while len(active_docs):
        marginals = word_likelihoods.weighted(shares[:, active_docs]).sum(axis=0)
        factors = word_likelihoods.total(
            word_likelihoods.likelihoods / marginals
        ) / word_likelihoods.total(1)
        not_converged = (
            np.log((factors * allowed[:, active_docs]).max(axis=0)) > _EM_TOLERANCE
        )
        shares[:, active_docs[not_converged]] *= factors[:, not_converged]
        if not not_converged.all():
            log_likelihoods[active_docs] = word_likelihoods.total(np.log(marginals))
            word_likelihoods = word_likelihoods.of(not_converged)
            active_docs = active_docs[not_converged]
    return shares / shares.sum(axis=0), log_likelihoods


def _main_language_posterior(
    word_likelihoods: WordLikelihoods, shares: np.ndarray
) -> np.ndarray:
    """Return the posterior of each document's main language, given the words attributed to it."""
    main_lang = shares.argmax(axis=0)
    weighted = word_likelihoods.weighted(shares)
    main_weighted = weighted[
        np.repeat(main_lang, word_likelihoods.counts),
        np.arange(len(word_likelihoods.uses)),
    ]
    logits = word_likelihoods.total(
        np.log(word_likelihoods.likelihoods) * (main_weighted / weighted.sum(axis=0))
    )
    return _softmax(logits)[main_lang, np.arange(len(main_lang))]


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(np.ascontiguousarray(logits - logits.max(axis=0)))
    return weights / weights.sum(axis=0)
