"""Build and intersect positional posting lists for one corpus segment.

A position is a word offset from the start of the segment, counted across documents. Each term's
positions are delta-encoded so that they compress well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threatflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    sorted_distinct,
)
from threatflow.llm.batches import SLICE_BYTES, iter_batch_slices
from threatflow.llm.packing import pack, unpack
from threatflow.llm.words import byte_mask, split_words

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NO_TERM = -1

_SEPARATOR = re.compile(b"[" + re.escape(SEPARATORS) + b"]")
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_CANDIDATES_AT_ONCE = 1 << 20


class Tokens(NamedTuple):
    """Tokenized texts: flattened ``ids`` into a ``vocabulary``, plus per-text word ``counts``."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Split non-null texts into ASCII-lowercased words, processing a few megabytes at a time."""
    parts = []
    for batch_slice in iter_batch_slices(texts):
        batch = texts[batch_slice]
        if len(batch) and batch[0].as_buffer().size > SLICE_BYTES:
            long_text_tokens = concat_tokens(
                [
                    _tokenize_chunk(chunk)
                    for chunk in _iter_text_chunks(batch[0].as_buffer())
                ]
            )
            parts.append(
                long_text_tokens._replace(
                    counts=long_text_tokens.counts.sum(keepdims=True)
                )
            )
            batch = batch[1:]
        parts.append(_tokenize_chunk(batch))
    return concat_tokens(parts)


def concat_tokens(parts: list[Tokens]) -> Tokens:
    """Concatenate tokenized texts in order, remapping their ids to a shared vocabulary."""
    if len(parts) == 1:
        return parts[0]
    merged = pa.concat_arrays([part.vocabulary for part in parts]).dictionary_encode()
    vocab_offsets = lengths_to_offsets(
        np.array([len(part.vocabulary) for part in parts])
    )
    id_mapping = merged.indices.to_numpy()
    ids = np.concatenate(
        [id_mapping[offset:][part.ids] for offset, part in zip(vocab_offsets, parts)]
    )
    return Tokens(
        merged.dictionary, ids, np.concatenate([part.counts for part in parts])
    )


def _tokenize_chunk(texts: pa.Array) -> Tokens:
    words = split_words(pc.ascii_lower(texts), SEPARATORS)
    return Tokens(words.vocabulary, words.ids.astype(np.int32), words.counts)


def _iter_text_chunks(text: pa.Buffer) -> Iterator[pa.Array]:
    """Yield chunks of a long text, splitting only at word boundaries."""
    start = 0
    while start < text.size:
        separator = _SEPARATOR.search(text, start + SLICE_BYTES)
        stop = separator.end() if separator else text.size
        yield pa.array([text[start:stop].to_pybytes()], pa.string())
        start = stop


def remove_word_ranges(text: pa.Buffer, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Replace each word range in the text with a newline. Ranges must be sorted and disjoint."""
    # Each word has two boundaries, so a range spans boundaries 2 * start to 2 * end - 1.
    pending_indices = np.column_stack([2 * starts, 2 * ends - 1]).ravel()
    split_offsets, offset = [0], 0
    for chunk in _iter_text_chunks(text):
        data = chunk[0].as_buffer().to_pybytes()
        boundaries = np.flatnonzero(
            np.diff(byte_mask(data, SEPARATORS), prepend=True, append=True)
        )
        split_offsets += (
            offset + boundaries[pending_indices[pending_indices < len(boundaries)]]
        ).tolist()
        pending_indices = pending_indices[pending_indices >= len(boundaries)] - len(
            boundaries
        )
        offset = offset + len(data)
    return b"\n".join(
        text[start:stop] for start, stop in batched([*split_offsets, text.size], 2)
    )


def build_inverted_index(tokens: Tokens) -> pa.Array:
    """Return the packed, delta-encoded positions of each term in the vocabulary."""
    keys = (tokens.ids.astype(np.int64) << _POSITION_BITS) | np.arange(len(tokens.ids))
    keys.sort()
    positions = keys.astype(np.uint32)
    offsets = lengths_to_offsets(
        np.bincount(tokens.ids, minlength=len(tokens.vocabulary))
    )
    deltas = np.diff(positions, prepend=np.uint32(0))
    deltas[offsets[:-1]] = positions[offsets[:-1]]
    return pack(deltas, offsets)


class PostingLists:
    """Decoded posting lists for a set of terms. A term's id is its index in ``packed``."""

    def __init__(self, packed: pa.Array) -> None:
        deltas, self._offsets = unpack(packed, np.uint32)
        self.lengths = np.diff(self._offsets)
        prefix_sums = lengths_to_offsets(deltas)
        base_keys = (np.arange(len(packed)) << _POSITION_BITS) - prefix_sums[
            self._offsets[:-1]
        ]
        # Keep all (term, position) keys in one sorted array so a single search can cover many terms.
        keys = prefix_sums[1:] + np.repeat(base_keys, self.lengths)
        self._keys = np.append(keys, (len(packed) + 1) << _POSITION_BITS)

    def match(self, phrases: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield all phrase matches as batches of (phrase id, start, exclusive end) arrays.

        Each phrase is a row of term ids, padded with ``NO_TERM``. A match is the shortest span from
        its start that contains the terms in order, with at most ``slop`` other words between them.
        """
        lengths = np.where(
            phrases == NO_TERM, np.iinfo(np.int64).max, self.lengths[phrases]
        )
        rarest_first = np.argsort(lengths, axis=1, kind="stable")
        min_lengths = lengths.min(axis=1)
        batch_bounds = (
            np.flatnonzero(
                np.diff(np.cumsum(min_lengths) * (slop + 1) // _CANDIDATES_AT_ONCE)
            )
            + 1
        )
        for batch_start, batch_end in pairwise(
            [0, *batch_bounds.tolist(), len(phrases)]
        ):
            phrase_ids, starts = self._candidates(
                phrases, rarest_first, np.arange(batch_start, batch_end), slop
            )
            for rank in range(1, phrases.shape[1]):
                term_offsets = rarest_first[phrase_ids, rank]
                terms = phrases[phrase_ids, term_offsets]
                expected_positions = starts + term_offsets
                in_window = (terms == NO_TERM) | (
                    self._next(terms, expected_positions) <= expected_positions + slop
                )
                phrase_ids = phrase_ids[in_window]
                starts = starts[in_window]
            yield self._in_order(phrases, phrase_ids, starts, slop)

    def _candidates(
        self,
        phrases: np.ndarray,
        rarest_first: np.ndarray,
        phrase_ids: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate phrase ids and start positions from the postings of each rarest term."""
        term_offsets = rarest_first[phrase_ids, 0]
        terms = phrases[phrase_ids, term_offsets]
        row_indices = lengths_to_row_indices(self.lengths[terms])
        shifts = self._offsets[terms] - lengths_to_offsets(self.lengths[terms])[:-1]
        positions = (
            self._keys[np.arange(len(row_indices)) + shifts[row_indices]]
            & _POSITION_MASK
        )
        starts = (positions - term_offsets[row_indices])[:, None] - np.arange(slop + 1)
        pairs = sorted_distinct(
            ((phrase_ids[row_indices, None] << _POSITION_BITS) | starts)[starts >= 0]
        )
        return pairs >> _POSITION_BITS, pairs & _POSITION_MASK

    def _in_order(
        self, phrases: np.ndarray, phrase_ids: np.ndarray, starts: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        phrase_lengths = (phrases != NO_TERM).sum(axis=1)[phrase_ids]
        if not slop:
            return phrase_ids, starts, starts + phrase_lengths
        ends = starts
        for terms in phrases[phrase_ids].T:
            next_ends = np.minimum(self._next(terms, ends) + 1, _POSITION_MASK)
            ends = np.where(terms == NO_TERM, ends, next_ends)
        is_match = (ends <= starts + phrase_lengths + slop) & (
            self._next(phrases[phrase_ids, 0], starts) == starts
        )
        return phrase_ids[is_match], starts[is_match], ends[is_match]

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position, or an out-of-range value if none."""
        base_keys = terms.astype(np.int64) << _POSITION_BITS
        return (
            self._keys[np.searchsorted(self._keys, base_keys + positions)] - base_keys
        )
