"""Entry points that run each corpus operator over a full table in an input folder.

The folder contains ``documents``, ``labels``, ``pages``, ``embeddings``, ``benchmark`` and
``conversations`` as ``<table>.parquet``.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from threatflow.llm import language, quality, toxicity, warc
from threatflow.llm.decontamination import build_index, compute_contamination
from threatflow.llm.embedding_dedup import link_embeddings
from threatflow.llm.jaccard_join import jaccard_components
from threatflow.llm.main_text import extract_main_text
from threatflow.llm.mixing import assign_cyclic_weights, plan_mixture
from threatflow.llm.pieces import load_vocabulary
from threatflow.llm.prefix_trie import build_trie
from threatflow.llm.samples import is_held_out
from threatflow.llm.sharding import assign_shards
from threatflow.llm.tokenization import encode_texts
from threatflow.llm.whitening import fit_whitening, whiten
from threatflow.session import new_scratch_path


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def language_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's languages with a model trained without the holdout set."""
    docs = read_table(spark, folder, "documents")
    model = language.train_language_model(docs.filter(~is_held_out()))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "languages"
    )


def quality_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and boosted trees."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train_quality_model(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, model).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality_score"),
    )


def warc_salvage(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as WARC files to shared scratch storage and return the records read back."""
    archive_path = new_scratch_path(spark)
    warc.write_archives(
        read_table(spark, folder, "pages"), archive_path, datetime.now(UTC)
    )
    return warc.resolve_revisits(
        warc.read_archives(spark, archive_path, contents=False)
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_grammar(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, labels)
    ).select("doc_id", is_held_out().alias("held_out"), "score", "predicted", "clauses")


def pivotal_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the words sampled per document, with source weights cycling through 1, 2 and 3."""
    docs = read_table(spark, folder, "documents")
    return plan_mixture(docs, assign_cyclic_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def consensus_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def multi_index_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links and connected component at a cosine threshold of 0.95."""
    return link_embeddings(read_table(spark, folder, "embeddings"), threshold=0.95)


def merge_dropout(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each document with 10% merge dropout and report whether the tokens round-trip."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs, load_vocabulary()).drop("text")


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.9 on word 3-grams."""
    docs = read_table(spark, folder, "documents")
    return jaccard_components(docs, shingle_words=3, threshold=0.9).drop("text_key")


def feistel_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shuffled slot in one of eight shards balanced by row count."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(docs, shards=8, order=docs.columns).selectExpr(
        *docs.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def feast_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Project each embedding onto the top 16 principal components, scaled to unit variance."""
    embeddings = read_table(spark, folder, "embeddings")
    return whiten(embeddings, fit_whitening(embeddings, components=16)).select(
        "vec_id", "whitened"
    )


def prefix_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes of the conversation prefix trie with their subtree totals."""
    return build_trie(read_table(spark, folder, "conversations")).nodes


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    index = build_index(read_table(spark, folder, "documents"))
    report = compute_contamination(
        index, read_table(spark, folder, "benchmark"), window_words=10
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
