"""Tests for BPE dropout: parity with SentencePiece and a reference encoder, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    table,
    add_conflicting_columns,
)
from tests.support import rows
from threatflow.llm.arrays import HASH_MULTIPLIER, mix64
from threatflow.llm.pieces import DEFAULT_MODEL, load_vocabulary
from threatflow.llm.tokenization import decode_tokens, encode_texts

FRAGMENTS = [
    *" \n\r;é梦\x00\N{PILE OF POO}",
    "the",
    "ation",
    " " * 20,
    "a" * 70,
    "<s>",
    "<0x41>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


def encoded(vocabulary, texts, dropout):
    return vocabulary.encode(
        pa.array(texts, pa.string()), np.arange(len(texts)), dropout
    )


def reference_encode(processor, text, key, dropout):
    """Repeatedly apply the best-scoring merge that survives dropout, rescanning the whole text."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁"))) if text else []

    def survives_dropout(position, piece_id):
        hash_input = (key + position * int(HASH_MULTIPLIER)) % 2**64 ^ piece_id
        return int(mix64(np.array([hash_input], np.uint64))[0]) / 2**64 >= dropout

    while candidates := [
        (-processor.get_score(piece_id), index)
        for index, ((position, left), (_, right)) in enumerate(
            zip(symbols, symbols[1:])
        )
        if (piece_id := processor.piece_to_id(left + right)) > 258
        and survives_dropout(position, piece_id)
    ]:
        _, index = min(candidates)
        (position, left), (_, right) = symbols[index : index + 2]
        symbols[index : index + 2] = [(position, left + right)]
    ids = []
    for _, symbol in symbols:
        byte_fallback = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in symbol.encode()
        ]
        ids += (
            [piece_id] if (piece_id := processor.piece_to_id(symbol)) else byte_fallback
        )
    return ids


def test_zero_dropout_matches_sentencepiece_on_sample_data(
    vocabulary, library, data_dir
):
    texts = pq.read_table(data_dir / "sf0.01" / "documents.parquet")["text"].to_pylist()
    assert encoded(vocabulary, texts, 0).to_pylist() == library.encode(texts)


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_zero_dropout_matches_sentencepiece_on_edge_cases(vocabulary, library, texts):
    assert encoded(vocabulary, texts, 0).to_pylist() == list(map(library.encode, texts))


@settings(max_examples=60, deadline=None)
@given(TEXTS, st.sampled_from([0.1, 0.5, 1.0]))
def test_dropout_matches_reference_encoder(vocabulary, library, texts, dropout):
    expected = [
        reference_encode(library, text, key, dropout) for key, text in enumerate(texts)
    ]
    assert encoded(vocabulary, texts, dropout).to_pylist() == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text("▁ a")), st.floats(0, 1))
def test_round_trip_is_lossless(vocabulary, texts, dropout):
    assert vocabulary.decode(encoded(vocabulary, texts, dropout)).to_pylist() == texts


def test_segmentations_vary_with_key_and_seed_but_not_with_partitions(
    spark, vocabulary, library
):
    text = "Several different segmentations of this one sentence are possible. " * 3
    docs = documents(spark, [text] * 20)

    def collect_token_ids(df, **options):
        return rows(encode_texts(df, vocabulary, **options), "doc_id", "token_ids")

    baseline = collect_token_ids(docs)
    reseeded = collect_token_ids(docs, seed=1)
    assert baseline == collect_token_ids(docs.repartition(7))
    assert len({tuple(tokens) for _, tokens in baseline + reseeded}) == 40
    assert {library.decode(tokens) for _, tokens in baseline} == {text}
    assert {len(tokens) for _, tokens in collect_token_ids(docs, dropout=1)} == {
        len(text) + 1
    }


def test_handles_edge_cases_duplicates_conflicting_columns_and_empty_input(
    spark, vocabulary
):
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(1), 300_000), "ab" * 20_000]
    docs = add_conflicting_columns(
        table(spark, "documents", [(None, text) for text in texts] * 2), "n_tokens"
    )
    tokens = encode_texts(docs, vocabulary)
    assert rows(
        tokens.groupBy("token_ids", "round_trip").count(), "round_trip", "count"
    ) == [
        *[(True, 2)] * (len(texts) - 2),
        (True, 4),
    ]
    decoded = decode_tokens(tokens.drop("text"), vocabulary).drop("token_ids")
    assert rows(decoded, "text") == sorted((text or "",) for text in texts * 2)
    assert_conflicting_columns_preserved(decoded)
    assert encode_texts(docs.limit(0), vocabulary).isEmpty()


def test_invalid_token_ids_decode_to_replacement_character(spark, vocabulary):
    token_id_lists = [None, [], [1, 2], [None, -5, 32_000, 0], [3 + 0xFF]]
    df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "id int, token_ids array<int>"
    )
    texts = [text for _, text in rows(decode_tokens(df, vocabulary), "id", "text")]
    assert texts == [
        None,
        "",
        "",
        "\N{REPLACEMENT CHARACTER}" * 4,
        "\N{REPLACEMENT CHARACTER}",
    ]
