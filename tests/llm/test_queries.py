"""Tests for the corpus queries and pipeline, using the sample tables and synthetic edge cases."""

from __future__ import annotations

import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, expr
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    prose,
    table,
    write_corpus,
)
from tests.support import assert_tables_equal, rows
from threatflow.llm import queries, queries_sql
from threatflow.llm.__main__ import main
from threatflow.llm.queries import read_table


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    rng = random.Random(1)
    texts = [prose(rng, 40) for _ in range(12)]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        texts[0],
        f"{texts[1]} ka",
        f"{texts[2]}\n#\n{texts[2]}",
    ]
    sources = [None, "a", "a", "a", "a", "a", "B", "c"]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=[
            (n, text, "aa", rng.choice(sources)) for n, text in enumerate(texts)
        ],
        pages=[(-n, None, text) for n, text in enumerate(texts)],
        benchmark=[
            (9, texts[1][20:].upper()),
            (10, texts[1][:99]),
            *enumerate(EDGE_CASE_TEXTS, 20),
        ],
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_trees, queries_sql.DOCUMENT_STATISTICS),
        (queries.warc_salvage, queries_sql.ARCHIVED_PAGES),
        (queries.pivotal_mixing, queries_sql.SOURCE_TARGETS),
        (queries.jaccard_join, queries_sql.JACCARD_COMPONENTS),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, request, query, statement, tables):
    corpus_dir = request.getfixturevalue(tables)
    expected = run_corpus_sql(corpus_dir, statement)
    assert_tables_equal(
        query(spark, corpus_dir).select(*expected.column_names), expected
    )


@pytest.mark.parametrize(
    ("query", "truth", "agrees", "least"),
    [
        (queries.language_mixture, "documents", "lang_pred = lang", 0.99),
        (queries.toxicity_grammar, "labels", "predicted = toxic", 0.97),
    ],
    ids=["language", "toxicity"],
)
def test_held_out_accuracy_meets_threshold_without_label_leakage(
    spark, sample, tmp_path, query, truth, agrees, least
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    result = query(spark, sample)
    assert all(
        flag == is_held_out(doc_id)
        for doc_id, flag in rows(result, "doc_id", "held_out")
    )
    held_out_df = result.filter("held_out").join(
        read_table(spark, sample, truth), "doc_id"
    )
    assert held_out_df.agg(avg(expr(f"int({agrees})"))).first()[0] >= least

    label_overrides = {"documents": {"lang": "xx"}, "labels": {"toxic": 1}}
    corrupted_tables = {
        name: [
            (row | override if is_held_out(row["doc_id"]) else row).values()
            for row in pq.read_table(f"{sample}/{name}.parquet").to_pylist()
        ]
        for name, override in label_overrides.items()
    }
    rerun_result = query(spark, write_corpus(tmp_path, **corrupted_tables))
    assert rows(rerun_result, "doc_id", "score") == rows(result, "doc_id", "score")


def test_remaining_queries_return_one_row_per_input(spark, odd):
    count = read_table(spark, odd, "documents").count()
    assert (
        queries.consensus_extraction(spark, odd).filter("text IS NOT NULL").count()
        == count
    )
    assert queries.merge_dropout(spark, odd).filter("round_trip").count() == count
    for query in (
        queries.multi_index_dedup,
        queries.feast_whitening,
        queries.prefix_trie,
    ):
        assert query(spark, odd).isEmpty()
    texts = rows(read_table(spark, odd, "documents"), "doc_id", "text")
    assert rows(
        queries.feistel_sharding(spark, odd), "doc_id", "size", "text_crc32", "law"
    ) == [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows")
        for doc_id, text in texts
        for data in [(text or "").encode()]
    ]


def test_cli_writes_query_result(spark, odd, tmp_path):
    main(["feistel_sharding", "--input", odd, "--output", str(tmp_path / "out")])
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "out")), queries.feistel_sharding(spark, odd)
    )
