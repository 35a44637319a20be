"""Helpers for building small test corpora. All text is synthetic, built from invented syllables."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}
SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni no".split(),
    "bb": "brü gel schw ung ver eit ach".split(),
    "cc": "les eau oui ré que ment ç".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "12 34 !!",
    "one",
    "x\x00y z \N{PILE OF POO} İß",
]

# Names of the intermediate columns that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "result key key_0 key_hash copy copies origin unit row number position range_id node block "
    "host paths digest payload document label weight RESULT_ a.b vector member depth segment term"
).split()


def prose(rng: random.Random, num_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_arrow_table(name: str, records: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with ``SCHEMAS[name]`` from tuples. Missing trailing values are null."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )


def table(spark: SparkSession, name: str, records: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, records))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, "documents", enumerate(texts))


def write_corpus(corpus_dir: Path, **tables: Iterable[Sequence]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def run_corpus_sql(corpus_dir: Path | str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with operators' internal columns and ``output_columns``."""
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *output_columns)
        ),
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    actual = result_df.toArrow()
    assert len(set(actual.column_names)) == actual.num_columns
    assert {
        value for name in INTERNAL_COLUMN_NAMES for value in actual[name].to_pylist()
    } == {"mine"}


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def spark_xxhash64(*values: bytes | int) -> int:
    """Compute Spark's ``xxhash64`` for binary and long values."""
    state = 42
    for value in values:
        data = (
            value
            if isinstance(value, bytes)
            else value.to_bytes(8, "little", signed=True)
        )
        state = xxhash.xxh64_intdigest(data, state)
    return state - (state >> 63 << 64)
