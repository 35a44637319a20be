"""Word shingles and prefix-filter signatures. Any two similar shingle sets share a signature.

Signatures follow the partitioned k-wise prefix filter (Wang, Xiao, Qin, Wang, Zhang and Ishikawa,
2016). Shingles are ordered by ascending frequency. A rare shingle is a signature by itself.
Frequent shingles are used only in combinations of two or three, which requires a longer prefix.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from threatflow.llm.arrays import HASH_MULTIPLIER, mix64, sorted_distinct
from threatflow.llm.words import split_words

_SIGNATURE_MASK = (1 << 63) - 1


class ShingleSets(NamedTuple):
    """The shingle sets of a batch of texts, in compressed sparse row (CSR) layout.

    Attributes:
        shingles: the distinct 64-bit shingle hashes in the batch, sorted ascending.
        members: the concatenated sets, each as ascending indices into ``shingles``.
        offsets: the start offset of each set in ``members``, followed by the end of the last set.
    """

    shingles: np.ndarray
    members: np.ndarray
    offsets: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of distinct ``width``-word shingles, ignoring ASCII case.

    A text with fewer words yields its whole word sequence as a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad each text so that shingles do not cross text boundaries.
    positions = np.arange(len(words.ids)) + (width - 1) * words.owners
    padded = np.zeros(len(words.ids) + (width - 1) * len(texts), np.uint64)
    padded[positions] = word_hashes[words.ids]
    last_start = words.offsets[:-1] + np.maximum(words.counts - width, 0)
    is_start = np.arange(len(words.ids)) <= last_start[words.owners]
    window_hashes = padded
    for shift in range(1, width):
        window_hashes = window_hashes[:-1] * HASH_MULTIPLIER + padded[shift:]

    shingles, shingle_ids = np.unique(
        mix64(window_hashes[positions[is_start]]), return_inverse=True
    )
    entries = sorted_distinct(words.owners[is_start] << 32 | shingle_ids)
    offsets = np.searchsorted(entries, np.arange(len(texts) + 1) << 32)
    return ShingleSets(shingles, entries & 0xFFFFFFFF, offsets)


def frequency_levels(frequencies: np.ndarray) -> np.ndarray:
    """Return ``ceil(log2(frequency))``. Level 0 means that a shingle occurs in only one text."""
    return np.ceil(np.log2(frequencies)).astype(np.uint8)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each shingle flips one bit, as a power-of-two count of 64-bit words.

    It uses one to two bits per shingle. The Hamming distance between two sketches is a lower bound
    on the size of the sets' symmetric difference, even when the longer sketch is XOR-folded to the
    length of the shorter.
    """
    n_bits = max(64, 1 << (len(shingles) - 1).bit_length())
    flip_counts = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(flip_counts & 1).view(np.int64)


@dataclass(frozen=True)
class PrefixFilter:
    """Generates signatures for Jaccard similarity >= ``threshold``, with no false negatives.

    Attributes:
        class_levels: the maximum frequency level for shingles used singly, then in pairs, and so
            on. The default cutoffs are 32 and 1,024 texts; the rest are used in triples.
    """

    threshold: Fraction
    class_levels: tuple[int, ...] = (5, 10)

    def may_link(self, sizes: np.ndarray, shared_counts: np.ndarray) -> np.ndarray:
        """Return whether each set has enough non-unique shingles to possibly match another set."""
        return (sizes > 0) & self.is_similar(shared_counts, sizes + shared_counts)

    def is_similar(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        union = summed_sizes - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def signatures(self, shingles: np.ndarray, levels: np.ndarray) -> list[int]:
        """Return the signatures of one set, given its sorted shingles and their frequency levels.

        A pair is matched in the power-of-two size band of its smaller set, so each set emits
        signatures for every band from that of its smallest possible match up to its own.
        """
        size = len(shingles)
        min_overlap = ceil(size * self.threshold)
        shared_indices = np.flatnonzero(levels)
        order = shared_indices[np.argsort(levels[shared_indices], kind="stable")]
        sorted_shingles = shingles[order].tolist()
        arities = (1 + np.searchsorted(self.class_levels, levels[order])).tolist()
        # A match already misses every unique shingle, so it can miss only this many shared ones.
        max_missing = len(shared_indices) - min_overlap
        bands = range(min_overlap.bit_length() - 1, size.bit_length())
        return list(
            {
                signature & _SIGNATURE_MASK
                for band in bands
                for signature in _generate_prefix_signatures(
                    sorted_shingles, arities, max_missing, self._parts(1 << band)
                )
            }
        )

    def _parts(self, min_size: int) -> int:
        """Return the number of hash partitions per frequent class for sets of ``min_size`` or more.

        Combinations are formed within a partition, so their count grows only linearly with set
        size. Each partition lengthens the prefix, and 0 means that the sets are too small for any.
        """
        prefix_overhead = sum(range(len(self.class_levels) + 1))
        max_partitions = (ceil(min_size * self.threshold) - 1) // max(
            prefix_overhead, 1
        )
        return min(max_partitions, ceil(min_size * (1 - self.threshold) / 2) or 1)


def _generate_prefix_signatures(
    shingles: list[int], arities: list[int], max_missing: int, n_partitions: int
) -> Iterator[int]:
    """Yield signatures, extending the prefix until any matching set must share at least one.

    To share no combination from a partition with n shingles of arity k, a set must be missing at
    least n - k + 1 of those shingles.
    """
    partitions: dict[tuple[int, int], list[int]] = defaultdict(list)
    min_missing = 0
    for shingle, arity in zip(shingles, arities):
        if min_missing > max_missing:
            return
        if arity == 1 or not n_partitions:
            min_missing += 1
            yield shingle
            continue
        partition = partitions[arity, shingle % n_partitions]
        min_missing += len(partition) >= arity - 1
        yield from (
            shingle + sum(others) for others in combinations(partition, arity - 1)
        )
        partition.append(shingle)
