"""Test the positional index against a brute-force sliding-window search on synthetic text."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    table,
    add_conflicting_columns,
)
from tests.support import configured, rows
from threatflow.llm import postings
from threatflow.llm.decontamination import (
    build_index,
    compute_contamination,
    find_matches,
    open_index,
    remove_matches,
)


def split_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_match_end(words, start, window, slop):
    candidates = enumerate(words[start : start + len(window) + slop], start + 1)
    ends = [
        next((end for end, word in candidates if word == term), None) for term in window
    ]
    return ends[-1] if ends[0] == start + 1 else None


def reference_matches(docs, items, width, slop):
    for doc_id, text in docs:
        words = split_terms(text)
        for item_id, item_text in items:
            terms = split_terms(item_text)
            covered = {True: set(), False: set()}
            for offset in range(max(len(terms) - width + 1, bool(terms))):
                window = terms[offset : offset + width]
                for start in range(len(words)):
                    if words[start] == window[0] and (
                        end := find_match_end(words, start, window, slop)
                    ):
                        covered[end - start == len(window)].update(range(start, end))
            for is_exact, matched_positions in covered.items():
                for _, run in groupby(
                    enumerate(sorted(matched_positions)), lambda pair: pair[1] - pair[0]
                ):
                    positions = [pos for _, pos in run]
                    yield doc_id, item_id, positions[0], positions[-1] + 1, is_exact


def reference_contamination(docs, items, width, slop=0):
    for doc in docs:
        matches = list(reference_matches([doc], items, width, slop))
        matched_positions = {
            pos for *_, start, end, _ in matches for pos in range(start, end)
        }
        item_ids = sorted({item_id for _, item_id, *_ in matches} - {None})
        yield doc[0], len(split_terms(doc[1])), len(matched_positions), item_ids, bool(
            matched_positions
        )


@pytest.mark.parametrize(("width", "slop"), [(1, 0), (4, 0), (4, 2), (10, 3)])
def test_matches_equal_sliding_window_reference_across_segments_and_blocks(
    spark, tmp_path, monkeypatch, width, slop
):
    rng = random.Random(width + slop)

    def random_text(max_words):
        words = rng.choices(
            "a B c1 é rare".split(), [20, 9, 5, 3, 1], k=rng.randint(0, max_words)
        )
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    docs = [(n, random_text(40)) for n in range(90)]
    items = [(n, random_text(14)) for n in range(25)]
    monkeypatch.setattr(postings, "_CANDIDATES_AT_ONCE", 300)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        build_index(
            table(spark, "documents", docs), str(tmp_path / "index"), segment_words=400
        )
    index = open_index(spark, str(tmp_path / "index"))
    assert index.postings.select("segment").distinct().count() > 4
    search_args = (index, table(spark, "benchmark", items), width, slop, 300)
    assert rows(find_matches(*search_args)) == sorted(
        reference_matches(docs, items, width, slop)
    )
    assert rows(compute_contamination(*search_args)) == list(
        reference_contamination(docs, items, width, slop)
    )


def test_edited_passage_is_proximity_match_and_matches_do_not_span_documents(spark):
    item_text = "one two three four five six seven eight nine ten"
    texts = [
        f"So: {item_text.upper()}!",
        item_text.replace("five", "five, or rather"),
        item_text[:18],
        item_text[18:],
    ]
    index = build_index(documents(spark, texts).coalesce(1))
    items = [(7, item_text)]
    exact_match = (0, 7, 1, 11, True)
    for slop, expected in (
        (1, [exact_match]),
        (2, [exact_match, (1, 7, 0, 12, False)]),
    ):
        assert (
            rows(find_matches(index, table(spark, "benchmark", items), slop=slop))
            == expected
        )


def test_handles_nulls_duplicates_and_empty_inputs(spark):
    docs = [
        (None, "one"),
        (0, "unnamed one"),
        (0, "unnamed one"),
        *enumerate(EDGE_CASE_TEXTS, 1),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "ONE"),
        (4, "one"),
        (9, "z"),
        (None, "unnamed"),
    ]
    index = build_index(
        add_conflicting_columns(table(spark, "documents", docs), "n_words")
    )
    report_df = compute_contamination(
        index, add_conflicting_columns(table(spark, "benchmark", items), "n_hit")
    )
    assert rows(report_df) == list(reference_contamination(docs, items, 10))
    empty_benchmark_df = table(spark, "benchmark", [])
    assert rows(compute_contamination(index, empty_benchmark_df)) == list(
        reference_contamination(docs, [], 10)
    )
    empty_index = build_index(documents(spark, []))
    assert compute_contamination(
        empty_index, table(spark, "benchmark", items)
    ).isEmpty()


def test_long_document_is_searched_without_truncation(spark):
    passage = prose(random.Random(1), 30, "cc")
    index = build_index(documents(spark, ["echo " * 1_000_000 + passage, "clean"]))
    benchmark_df = table(spark, "benchmark", [(1, "echo " * 500), (2, passage)])
    assert rows(find_matches(index, benchmark_df)) == [
        (0, 1, 0, 1_000_000, True),
        (0, 2, 1_000_000, 1_000_030, True),
    ]


def test_large_benchmark_matches_across_window_batches(spark):
    def numbered_words(start, stop):
        return " ".join(f"w{n}" for n in range(start, stop))

    index = build_index(
        documents(spark, [numbered_words(0, 300_000), numbered_words(299_995, 300_012)])
    )
    items = [
        (1, numbered_words(0, 300_000)),
        (2, ""),
        (3, numbered_words(300_000, 300_020)),
        (4, "w7 w8"),
    ]
    assert rows(find_matches(index, table(spark, "benchmark", items))) == [
        (0, 1, 0, 300_000, True),
        (0, 4, 7, 9, True),
        (1, 3, 5, 17, True),
    ]


def test_tokenize_slices_long_text_on_word_boundaries(monkeypatch):
    texts = [prose(random.Random(2), 300, "bb") + " " + "x" * 99, "", "Tail"]
    monkeypatch.setattr(postings, "SLICE_BYTES", 16)
    tokens = postings.tokenize(pa.array(texts))
    assert tokens.counts.tolist() == [301, 0, 1]
    words = tokens.vocabulary.cast(pa.binary()).take(tokens.ids)
    assert words.to_pylist() == split_terms(" ".join(texts))


def reference_remove_matches(text, matched_positions):
    data = text.encode()
    words = list(re.finditer(rb"[0-9A-Za-z\x80-\xff]+", data))
    for is_matched, run in groupby(
        reversed(range(len(words))), matched_positions.__contains__
    ):
        if is_matched:
            positions = list(run)
            data = (
                data[: words[positions[-1]].start()]
                + b"\n"
                + data[words[positions[0]].end() :]
            )
    return data.decode()


@pytest.mark.parametrize(("slop", "margin"), [(0, 0), (1, 2)])
def test_removes_exactly_the_matched_words_from_each_row(spark, slop, margin):
    rng = random.Random(margin)

    def random_text(max_words):
        words = rng.choices("a B c1 é 漢字".split(), k=rng.randint(4, max_words))
        return "".join(rng.choice([" ", ", ", "_", "\n"]) + word for word in words)[1:]

    items = [(item_id, random_text(8)) for item_id in range(8)]
    docs = [(rng.choice([None, *range(60)]), random_text(60)) for _ in range(150)]
    docs += docs[:20] + [
        (7, None),
        (7, ""),
        (7, items[0][1]),
        (None, items[0][1].upper()),
    ]
    expected = []
    for doc_id, text in docs:
        matches = reference_matches([(doc_id, text)], items, 4, slop)
        positions = {
            pos
            for *_, start, end, _ in matches
            for pos in range(start - margin, end + margin)
        }
        positions &= set(range(len(split_terms(text))))
        expected.append(
            (
                doc_id,
                reference_remove_matches(text, positions) if positions else text,
                len(positions),
            )
        )
    docs_df = spark.createDataFrame(docs, "doc_id long, text string")
    docs_df = add_conflicting_columns(docs_df, "cuts", "shortened", "n_removed")
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    result_df = remove_matches(
        docs_df, build_index(docs_df, None, 500), benchmark_df, 4, slop, margin
    )
    assert Counter(rows(result_df, "doc_id", "text", "n_removed")) == Counter(expected)
    assert 20 < sum(n_removed > 0 for *_, n_removed in expected) < len(docs) - 5
    assert_conflicting_columns_preserved(result_df)


def test_removes_word_ranges_across_slice_boundaries(monkeypatch):
    monkeypatch.setattr(postings, "SLICE_BYTES", 16)
    text = " ".join(f"wörd{n}," for n in range(200))
    starts = np.array([0, 10, 50, 199])
    ends = np.array([1, 40, 51, 200])
    matched_positions = {
        pos for start, end in zip(starts, ends) for pos in range(start, end)
    }
    actual = postings.remove_word_ranges(pa.py_buffer(text.encode()), starts, ends)
    assert actual.decode() == reference_remove_matches(text, matched_positions)


def test_searches_multiple_indexes_and_skips_rows_modified_since_indexing(
    spark, tmp_path
):
    docs_df = documents(spark, ["x one two y", "one", "two", "One, two!"])
    benchmark_df = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    index_paths = [str(tmp_path / name) for name in ("old", "new")]
    for index_path, predicate in zip(index_paths, ("doc_id < 2", "doc_id >= 2")):
        build_index(docs_df.filter(predicate).coalesce(1), index_path)
    index = open_index(spark, *index_paths)
    assert rows(compute_contamination(index, benchmark_df), "doc_id", "n_hit") == [
        (0, 2),
        (1, 0),
        (2, 0),
        (3, 2),
    ]
    edited_df = documents(spark, ["x one two y", "one", "two", "some other words"])
    actual = rows(remove_matches(edited_df, index, benchmark_df), "doc_id", "text")
    assert [text for _, text in actual] == ["x \n y", "one", "two", "some other words"]
    assert (
        rows(remove_matches(docs_df, index, benchmark_df.limit(0)), "n_removed")
        == [(0,)] * 4
    )
    assert remove_matches(docs_df.limit(0), index, benchmark_df).isEmpty()
