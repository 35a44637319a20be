"""Detect abusive clauses in a batch of texts using word classes and the abuse grammar."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threatflow.llm.abuse_grammar import (
    ATTACK,
    CLASSES,
    INSULT,
    VIOLENCE,
    WORD,
    WORD_CLASSES,
)
from threatflow.llm.transducers import Transducer
from threatflow.llm.words import WHITE_SPACE, Words, split_words

# A lexicon term is either a whole word or a prefix followed by this wildcard.
STEM_WILDCARD = "*"
STEM_LENGTHS = range(3, 9)

_CLAUSE_END = "."
_SEPARATORS = WHITE_SPACE + string.punctuation.encode().translate(None, b"'\",.")
_BLANK_LINE = re.compile(r"\n[ \t\r]*+\n")
# Maps typographic punctuation and ASCII clause terminators to their normalized forms.
_PUNCTUATION_REPLACEMENTS = {
    "’": "'",
    "“”„«»": '"',
    "!?;…。": _CLAUSE_END,
    "¿¡‘—– ": " ",
}


class Clause(NamedTuple):
    """An abusive clause: its ``text`` row index, token span, attack word ids and their weights."""

    text: int
    words: slice
    attacks: np.ndarray
    factors: np.ndarray


def tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase tokens, including commas, quotation marks and clause terminators.

    A blank line ends a clause, but a single line break is treated as a space.
    """
    return split_words(
        pa.array(map(_normalize_text, texts.to_pylist()), pa.string()), _SEPARATORS
    )


def _normalize_text(text: str) -> str:
    text = _BLANK_LINE.sub(_CLAUSE_END, text)
    for chars, replacement in _PUNCTUATION_REPLACEMENTS.items():
        for char in chars:
            text = text.replace(char, replacement)
    for char in '",.':
        text = text.replace(char, f" {char} ")
    return f" {text} ".replace(" '", " ").replace("' ", " ").lower()


def match_terms(vocabulary: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary and term indices of all matches. Grammar words never match a stem."""
    is_stem = pc.ends_with(terms, STEM_WILDCARD)
    stems = pc.if_else(is_stem, pc.utf8_slice_codeunits(terms, 0, -1), None)
    lengths = pc.utf8_length(vocabulary).to_numpy()
    is_plain_word = _lookup_word_classes(vocabulary) == CLASSES.index(WORD)
    term_indices = [_index_in(vocabulary, terms)]
    for length in pc.unique(pc.utf8_length(stems.drop_null())).to_pylist():
        stem_indices = _index_in(pc.utf8_slice_codeunits(vocabulary, 0, length), stems)
        term_indices.append(
            np.where(is_plain_word & (lengths >= length), stem_indices, -1)
        )
    match_matrix = np.array(term_indices)
    return np.nonzero(match_matrix >= 0)[1], match_matrix[match_matrix >= 0]


def find_attacks(
    words: Words, lexicon_word_ids: np.ndarray, grammar: Transducer
) -> Iterator[Clause]:
    """Run the grammar on clauses containing any of ``lexicon_word_ids`` and yield those with attacks.

    A lexicon word is classed as an insult unless it already has another class. Clauses without a
    lexicon word have no accepting path, so they are skipped.
    """
    plain_class, insult_class, violence_class = map(
        CLASSES.index, (WORD, INSULT, VIOLENCE)
    )
    classes = _lookup_word_classes(words.vocabulary)
    classes[lexicon_word_ids[classes[lexicon_word_ids] == plain_class]] = insult_class
    is_trigger = np.zeros(len(classes), bool)
    is_trigger[lexicon_word_ids] = np.isin(
        classes[lexicon_word_ids], (insult_class, violence_class)
    )
    is_clause_end = pc.equal(words.vocabulary, _CLAUSE_END).to_numpy(
        zero_copy_only=False
    )
    is_boundary = np.append(False, is_clause_end[words.ids])
    is_boundary[words.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    get_attack_weights = cache(partial(grammar.weights_of, ATTACK))
    for clause_idx in np.unique(
        np.searchsorted(boundaries, np.flatnonzero(is_trigger[words.ids]), "right")
    ):
        end = boundaries[clause_idx]
        span = slice(
            boundaries[clause_idx - 1], end - is_clause_end[words.ids[end - 1]]
        )
        ids = words.ids[span]
        # The grammar treats a run of plain words as one, so collapse runs to get more cache hits.
        is_tagged = classes[ids] != plain_class
        ids = ids[is_tagged | np.append(True, is_tagged[:-1])]
        weights = np.array(
            get_attack_weights(
                tuple(CLASSES[class_id] for class_id in classes[ids].tolist())
            )
        )
        if weights.any():
            yield Clause(
                words.owners[span.start], span, ids[weights > 0], weights[weights > 0]
            )


def _lookup_word_classes(vocabulary: pa.Array) -> np.ndarray:
    class_ids = np.array(
        [*map(CLASSES.index, WORD_CLASSES.values()), CLASSES.index(WORD)]
    )
    return class_ids[_index_in(vocabulary, pa.array(list(WORD_CLASSES)))]


def _index_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set, skip_nulls=True).fill_null(-1).to_numpy()
