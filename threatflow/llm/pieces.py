"""Vectorised SentencePiece BPE tokenizer with BPE-dropout (Provilkov et al., 2020).

SentencePiece keeps a priority queue of adjacent symbol pairs that form a piece and pops the best
one first, breaking ties by leftmost position. Dropout discards a popped candidate instead of merging
it. Here that decision is a hash of the text's key, the position and the piece, so it is
deterministic and needs no random state.
"""

from __future__ import annotations

import heapq
import os
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from threatflow.llm.arrays import HASH_MULTIPLIER, lengths_to_offsets, mix64
from threatflow.llm.words import code_points

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_UNKNOWN, _MERGED_AWAY = -1, -2
_NO_CANDIDATE = 1 << 30
_POSITION_BITS = 8
# Run-length buckets for vectorised merging. Longer runs are merged individually with a heap.
_WIDTHS = (4, 8, 12, 16, 24, 64)
_NEIGHBOUR_BITS = 20
_PROBE_TEXT = " A  probe of ﬁne\tspacing,\n1234 and Ünïcödé ☃ "


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for one BPE model, about 1-2 MB in total.

    Attributes:
        spellings: the bytes that each token id decodes to.
        character_ids: the piece id of each code point. Out-of-range code points map to the last entry.
        byte_ids: the fallback piece id of each byte.
        pairs: the mergeable id pairs, packed as ``left << 32 | right``.
        merged_ids, priorities: the merged piece id and merge priority of each pair. The last
            entry is a sentinel for pairs that do not merge.
        may_touch: a hashed bitmap of the character pairs that are adjacent within any piece.
    """

    spellings: pa.Array
    character_ids: np.ndarray
    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    priorities: np.ndarray
    may_touch: np.ndarray

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode non-null texts as token ids. Each text's 64-bit key seeds its merge dropout."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        codepoints, offsets = code_points(prefixed)
        symbols = self.character_ids.take(codepoints, mode="clip")
        base_keys = (
            keys.astype(np.uint64) - offsets[:-1].astype(np.uint64) * HASH_MULTIPLIER
        )
        key_offsets = np.arange(len(codepoints), dtype=np.uint64) * HASH_MULTIPLIER
        merger = _BpeMerger(
            self, symbols, np.repeat(base_keys, np.diff(offsets)) + key_offsets, dropout
        )
        symbols = merger.run(offsets)

        is_unknown = symbols == _UNKNOWN
        unknown_codepoints = codepoints[is_unknown]
        token_counts = (symbols != _MERGED_AWAY).astype(np.int64)
        token_counts[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_codepoints, side="right"
        )
        ids = np.repeat(symbols, token_counts)
        fallback_bytes = np.frombuffer(
            unknown_codepoints.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == _UNKNOWN] = self.byte_ids[fallback_bytes]
        return pa.ListArray.from_arrays(lengths_to_offsets(token_counts)[offsets], ids)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of token ids to text. Unknown ids and invalid UTF-8 become U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        replacement_id = len(self.spellings) - 1
        piece_bytes = self.spellings.take(
            np.where(
                (flat_ids < 0) | (flat_ids > replacement_id), replacement_id, flat_ids
            )
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, piece_bytes, mask=ids.is_null()), b""
        )
        texts = [
            None if raw is None else raw.removeprefix(b" ").decode(errors="replace")
            for raw in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())

    def candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each symbol pair in ``pairs``, or -1 if it does not merge."""
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right)


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece model, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    Raises:
        ValueError: if the model is not a BPE model with byte fallback, a dummy space prefix and no
            normalisation. Other models cannot be decoded losslessly.
    """
    if not model_file and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a model file, or set TOKENIZER_DIR to the folder of the default one"
        )
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=model_file)
    piece_bytes = [b""] * len(model) + ["�".encode()]
    piece_to_id: dict[str, int] = {}
    byte_ids = np.array(
        [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    for byte, piece_id in enumerate(byte_ids):
        piece_bytes[piece_id] = bytes([byte])
    piece_bytes[model.unk_id()] = piece_bytes[-1]
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    for piece_id in range(len(model)):
        if not any(check(piece_id) for check in special_checks):
            # Use plain spaces so that a literal U+2581 in the input round-trips via byte fallback.
            piece = model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            piece_to_id[piece], piece_bytes[piece_id] = piece_id, piece.encode()

    codepoint_to_id = {
        ord(piece): piece_id
        for piece, piece_id in piece_to_id.items()
        if len(piece) == 1
    }
    character_ids = np.full(max(codepoint_to_id) + 2, _UNKNOWN, np.int32)
    character_ids[list(codepoint_to_id)] = list(codepoint_to_id.values())
    merges = [
        (piece[:split_at], piece[split_at:], piece_id)
        for piece, piece_id in piece_to_id.items()
        for split_at in range(1, len(piece))
        if piece[:split_at] in piece_to_id and piece[split_at:] in piece_to_id
    ]
    merged_ids = [piece_id for _, _, piece_id in merges]
    _, ranks = np.unique(
        [-model.get_score(piece_id) for piece_id in merged_ids], return_inverse=True
    )
    boundary_pairs = np.array(
        [(ord(left[-1]), ord(right[0])) for left, right, _ in merges]
    )
    adjacency_bitmap = np.zeros(1 << _NEIGHBOUR_BITS, bool)
    adjacency_bitmap[
        _neighbour_hash(*character_ids.take(boundary_pairs.T, mode="clip"))
    ] = True

    vocabulary = Vocabulary(
        spellings=pa.array(piece_bytes, pa.binary()),
        character_ids=character_ids,
        byte_ids=byte_ids,
        pairs=pd.Index(
            [piece_to_id[left] << 32 | piece_to_id[right] for left, right, _ in merges]
        ),
        merged_ids=np.array([*merged_ids, _UNKNOWN], np.int32),
        priorities=np.append(ranks << _POSITION_BITS, _NO_CANDIDATE).astype(np.int32),
        may_touch=adjacency_bitmap,
    )
    if vocabulary.encode(pa.array([_PROBE_TEXT]), np.zeros(1), 0)[
        0
    ].as_py() != model.encode(_PROBE_TEXT):
        raise ValueError(f"{model_file} is not a lossless merge-type model")
    return vocabulary


def _neighbour_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left.astype(np.uint32) * np.uint32(0x10001) + right.astype(np.uint32)
    return combined * np.uint32(0x9E3779B1) >> np.uint32(32 - _NEIGHBOUR_BITS)


class _BpeMerger:
    """Applies BPE merges to a flat array that stores each symbol at its first character's position.

    No piece can span two characters that are never adjacent within a piece. The symbols therefore
    split into short independent runs, mostly words, each with its own priority queue.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        symbols: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ) -> None:
        self.vocabulary = vocabulary
        self.symbols = np.append(symbols, np.int32(_UNKNOWN))
        self.keys = keys
        self.cutoff = np.uint64(int(dropout * (1 << 53)))
        self.following = np.arange(1, len(symbols) + 2, dtype=np.int32)
        self.preceding = self.following - 2

    def run(self, text_offsets: np.ndarray) -> np.ndarray:
        left, right = self.symbols[:-1], self.symbols[1:]
        is_run_end = ~self.vocabulary.may_touch.take(_neighbour_hash(left, right))
        is_run_end[text_offsets[text_offsets > 0] - 1] = True
        self.candidates = self.vocabulary.candidates(left, right)
        self.candidates[is_run_end] = -1
        ends = np.flatnonzero(is_run_end) + 1
        lengths = np.diff(ends, prepend=0)
        for prev_width, width in pairwise((1, *_WIDTHS)):
            in_bucket = (lengths > prev_width) & (lengths <= width)
            self._merge_side_by_side(
                ends[in_bucket] - lengths[in_bucket], ends[in_bucket], width
            )
        for run in np.flatnonzero(lengths > _WIDTHS[-1]):
            self._merge_by_heap(int(ends[run] - lengths[run]), int(ends[run]))
        return self.symbols[:-1]

    def _is_taken(self, positions: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        hashes = mix64(self.keys[positions] ^ piece_ids.astype(np.uint64))
        return hashes >> np.uint64(11) >= self.cutoff

    def _merge_side_by_side(
        self, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> None:
        """Merge a batch of runs, popping one candidate per run per step. Each column is a run's queue."""
        vocabulary = self.vocabulary
        symbols = self.symbols
        slots = np.arange(width, dtype=np.int32)[:, None]
        queues = vocabulary.priorities[
            self.candidates[np.minimum(starts + slots, ends - 1)]
        ]
        queues |= slots
        while len(runs := np.flatnonzero((best := queues.min(axis=0)) < _NO_CANDIDATE)):
            slot = best[runs] & ((1 << _POSITION_BITS) - 1)
            queues[slot, runs] = _NO_CANDIDATE
            pos = starts[runs] + slot
            piece_ids = vocabulary.merged_ids[self.candidates[pos]]
            accepted = np.flatnonzero(self._is_taken(pos, piece_ids))
            runs = runs[accepted]
            pos = pos[accepted]
            piece_ids = piece_ids[accepted]

            removed_pos = self.following[pos]
            next_pos = self.following[removed_pos]
            symbols[pos], symbols[removed_pos] = piece_ids, _MERGED_AWAY
            self.following[pos], self.preceding[next_pos] = next_pos, pos
            run_starts = starts[runs]
            queues[removed_pos - run_starts, runs] = _NO_CANDIDATE

            has_prev = pos > run_starts
            has_next = next_pos < ends[runs]
            left = np.concatenate([self.preceding[pos[has_prev]], pos[has_next]])
            right = np.concatenate([pos[has_prev], next_pos[has_next]])
            runs = np.concatenate([runs[has_prev], runs[has_next]])
            self.candidates[left] = pair_indices = vocabulary.candidates(
                symbols[left], symbols[right]
            )
            slot = left - starts[runs]
            queues[slot, runs] = vocabulary.priorities[pair_indices] | slot

    def _merge_by_heap(self, start: int, end: int) -> None:
        """Merge a single long run using a heap, in O(n log n) time."""
        vocabulary = self.vocabulary
        symbols = self.symbols
        heap: list[tuple[int, int, int]] = []

        def push_candidate(left: int, right: int) -> None:
            pair = int(symbols[left]) << 32 | int(symbols[right])
            pair_index = (
                vocabulary.pairs.get_loc(pair) if pair in vocabulary.pairs else -1
            )
            self.candidates[left] = pair_index
            if pair_index >= 0:
                heapq.heappush(
                    heap, (int(vocabulary.priorities[pair_index]), left, pair_index)
                )

        for position in range(start, end - 1):
            push_candidate(position, position + 1)
        while heap:
            _, pos, pair_index = heapq.heappop(heap)
            piece_ids = vocabulary.merged_ids[pair_index : pair_index + 1]
            if (
                self.candidates[pos] != pair_index
                or not self._is_taken(np.array([pos]), piece_ids)[0]
            ):
                continue
            removed_pos = self.following[pos]
            next_pos = int(self.following[removed_pos])
            symbols[pos], symbols[removed_pos] = piece_ids[0], _MERGED_AWAY
            self.candidates[pos] = self.candidates[removed_pos] = -1
            self.following[pos], self.preceding[next_pos] = next_pos, pos
            if pos > start:
                push_candidate(int(self.preceding[pos]), pos)
            if next_pos < end:
                push_candidate(pos, next_pos)
