"""Detect lookalike domains of protected brands and prioritize their assets in the queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_union,
    asc_nulls_last,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    flatten,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    sequence,
    split,
    substring,
    transform,
    translate,
    when,
)

from threatflow.functions.text import char_ngrams
from threatflow.operators.dimensions import ASSET_KEY
from threatflow.operators.skew import lookup_join, with_global_row_number, skew_join

# Homoglyph mapping: each digit resembles the letter at the same position.
LOOKALIKE_DIGITS = "01345"
LOOKALIKE_LETTERS = "oleas"


def lookalike_domains(views: DataFrame, brands: DataFrame) -> DataFrame:
    """Match each viewed domain to every brand it mimics by ``name``, ``digits`` or ``typo``.

    To avoid a cross join, candidates come from an equi-join on short blocking keys that every true
    match shares: a domain that contains a brand name also contains its prefix, and two words at
    edit distance 1 are equal after deleting at most one character from each.
    """
    brands = brands.withColumns(
        {"name": lower("brand"), "official": lower("official_domain")}
    )
    min_length, max_length = brands.selectExpr(
        "coalesce(min(length(name)), 1)", "coalesce(max(length(name)), 1)"
    ).first()
    brand_keys = array_append(
        _deletion_variants(col("name")),
        substring(_normalize_homoglyphs("name"), 1, min_length),
    )
    tokens = F.filter(
        split("folded", r"[.\-]"),
        lambda token: length(token).between(min_length - 1, max_length + 1),
    )
    domain_keys = array_union(
        char_ngrams("folded", min_length),
        flatten(transform("pieces", _deletion_variants)),
    )
    domains = (
        views.filter("domain IS NOT NULL")
        .groupBy("domain")
        .agg(count("*").alias("views"))
        .withColumn("folded", _normalize_homoglyphs("domain"))
        .withColumn("pieces", tokens)
    )
    candidates = lookup_join(
        domains.withColumn("key", explode(domain_keys)),
        brands.withColumn("key", explode(array_distinct(brand_keys))),
        ["key"],
    )
    brand_name = col("name")
    is_typo = exists("pieces", lambda token: levenshtein(token, brand_name) == 1)
    match_type = (
        when(col("domain").contains(brand_name), "name")
        .when(col("folded").contains(brand_name), "digits")
        .when(is_typo, "typo")
    )
    return (
        candidates.filter("NOT endswith('.' || domain, '.' || official)")
        .select("domain", "brand", match_type.alias("match_type"), "views")
        .filter("match_type IS NOT NULL")
        .distinct()
    )


def _normalize_homoglyphs(column: str) -> Column:
    return translate(column, LOOKALIKE_DIGITS, LOOKALIKE_LETTERS)


def _deletion_variants(word: Column) -> Column:
    """Return every single-character deletion of ``word``, plus the word itself."""
    return transform(
        sequence(lit(1), length(word) + 1),
        lambda position: overlay(word, lit(""), position, 1),
    )


def prioritize_queue(
    sighting_counts: DataFrame, assets: DataFrame, lookalikes: DataFrame
) -> DataFrame:
    """Apply :func:`rank_assets` to the observed assets that have no dimension row."""
    unassessed = skew_join(
        sighting_counts, assets.select(*ASSET_KEY), ASSET_KEY, "left_anti"
    )
    return rank_assets(unassessed, lookalikes)


def rank_assets(sighting_counts: DataFrame, lookalikes: DataFrame) -> DataFrame:
    """Rank observed assets: those on a lookalike domain first, then by earliest first-seen time."""
    lookalike_flags = lookalikes.selectExpr("domain", "true AS is_lookalike").distinct()
    queue = (
        skew_join(sighting_counts, lookalike_flags, ["domain"], "left")
        .groupBy(*ASSET_KEY)
        .agg(
            F.min("first_seen_ts").alias("first_seen_ts"),
            expr("count(is_lookalike) > 0 AS on_lookalike"),
        )
    )
    order_by = [desc("on_lookalike"), asc_nulls_last("first_seen_ts"), *ASSET_KEY]
    return with_global_row_number(queue, order_by, "queue_rank")
