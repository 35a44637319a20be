"""Detect near-duplicates of suspicious inline scripts, which exact hash IDs cannot match.

Similarity is the Jaccard index of two scripts' sets of five-character shingles. Candidate pairs
come from prefix filtering (Xiao, Wang, Lin and Yu, 2008): with shingles ordered from rare to
common, two scripts can only reach the threshold if their first shared shingle comes early in both.

Scripts from a kit that fills a template from short value lists have no rare shingles, so most of
their pairs pass the prefix filter. A parity bitmap filter (Sandes, Teodoro and Melo, 2020) prunes
these pairs within the join, before they are shuffled or their shingles are fetched. Neither filter
produces false negatives.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bit_xor,
    col,
    desc,
    expr,
    floor,
    least,
    length,
    lit,
    log,
    pmod,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from threatflow.functions.arrays import with_pushdown_barrier
from threatflow.functions.text import char_ngrams
from threatflow.operators.skew import skew_join
from threatflow.session import materialize, get_task_count

SHINGLE_LENGTH = 5
# Factor by which the number of suspicious scripts grows from one search batch to the next.
_WAVE_GROWTH_FACTOR = 8
# Prevents rounding errors from pruning a pair that is exactly at the threshold.
_FLOAT_TOLERANCE = 1e-6
# One column per 64-bit word of the bitmap, which stays selective up to about two shingles per bit.
_PARITY_COLUMNS = [f"parity_{word}" for word in range(32)]


def script_variants(assets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Match each unflagged inline script to one suspicious script with similarity >= ``threshold``.

    A widely deployed kit can have millions of near-duplicates, but each script needs only one
    match. Suspicious scripts are therefore processed in batches of increasing size, and matched
    scripts are excluded from later batches. The last batch covers all remaining suspicious scripts.
    """
    scripts = shingle_scripts(assets)
    prefixes = build_prefix_tokens(scripts, threshold)
    unmatched = prefixes.filter("NOT is_flagged")
    flagged = prefixes.filter("is_flagged")

    max_token_frequency = (
        flagged.groupBy("token").count().agg(F.max("count")).first()[0] or 1
    )
    num_batches = max(1, math.ceil(math.log(max_token_frequency, _WAVE_GROWTH_FACTOR)))
    uniform_hash = (pmod(xxhash64("script_id"), 2**53) + 1) / 2**53
    assigned_batch = least(
        floor(-log(float(_WAVE_GROWTH_FACTOR), uniform_hash)), lit(num_batches - 1)
    )

    batch_results = []
    for batches_left in reversed(range(num_batches)):
        pairs = generate_candidate_pairs(
            unmatched, flagged.filter(assigned_batch == batches_left), threshold
        )
        matches = _find_best_matches(pairs, scripts, threshold)
        if batches_left:
            matches = materialize(matches)
            unmatched = unmatched.join(matches, "script_id", "left_anti")
        batch_results.append(matches)
    return reduce(DataFrame.union, batch_results)


def shingle_scripts(assets: DataFrame) -> DataFrame:
    """Compute and materialize each inline script's distinct ``shingles`` as 64-bit hashes."""
    inline_scripts = assets.filter(
        col("is_inline") & (length("asset_ref") >= SHINGLE_LENGTH)
    )
    hashes = transform(
        char_ngrams("asset_ref", SHINGLE_LENGTH), lambda ngram: xxhash64(ngram)
    )
    return materialize(
        inline_scripts.select(
            col("asset_id").alias("script_id"),
            expr("is_suspicious <=> true AS is_flagged"),
            array_distinct(hashes).alias("shingles"),
        )
    )


def build_prefix_tokens(scripts: DataFrame, threshold: float) -> DataFrame:
    """Return each script's prefix tokens: those that can be the first it shares with a match.

    Shingles that occur in exactly the same scripts, such as those of one long identifier, are
    merged into one ``token``. Each row has the script's ``size``, its bitmap, and ``rest``, the
    number of its shingles from that token onward.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be in (0, 1]")
    postings = scripts.select(
        "*", with_pushdown_barrier(size=size("shingles"))
    ).selectExpr("script_id", "is_flagged", "size", "explode(shingles) AS shingle")
    # Shingles found only in flagged or only in unflagged scripts sort first and produce no pairs.
    tokens = (
        postings.groupBy("shingle")
        .agg(
            expr("double(count_if(is_flagged)) * count_if(NOT is_flagged) AS pairs"),
            expr("bit_xor(xxhash64(script_id)) AS token"),
        )
        .filter("pairs > 0")
    )
    frequency_desc_window = Window.partitionBy("script_id").orderBy(
        desc("pairs"), "token"
    )
    prefixes = (
        skew_join(postings, tokens, ["shingle"])
        .repartition("script_id")
        .groupBy("script_id", "is_flagged", "size", "pairs", "token")
        .count()
        .withColumn("rest", F.sum("count").over(frequency_desc_window))
        .filter(col("rest") + _FLOAT_TOLERANCE >= threshold * col("size"))
        .drop("pairs", "count")
    )
    return materialize(prefixes.join(_build_parity_bitmaps(postings), "script_id"))


def _build_parity_bitmaps(postings: DataFrame) -> DataFrame:
    """Build a parity bitmap for each script.

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of the symmetric difference of their shingle sets.
    """
    bit_mask = expr("shiftleft(1L, int(shingle & 63))")
    word_index = pmod(shiftright("shingle", 6), len(_PARITY_COLUMNS))
    words = (
        bit_xor(when(word_index == i, bit_mask).otherwise(0))
        for i in range(len(_PARITY_COLUMNS))
    )
    return postings.groupBy("script_id").agg(*words).toDF("script_id", *_PARITY_COLUMNS)


def generate_candidate_pairs(
    unmatched: DataFrame, flagged: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs that pass the positional and bitmap filters, once per matching token.

    The smaller script of a pair must have enough shingles left to match a script of its own size,
    which gives it a shorter prefix. Each join restricts one side to this short prefix, so scripts
    that only share boilerplate are never joined.
    """

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return overlap * (1 + threshold) + _FLOAT_TOLERANCE >= total_size * threshold

    def join_on_token(left: DataFrame, right: DataFrame) -> DataFrame:
        right_struct = struct("script_id", "size", "rest", *_PARITY_COLUMNS).alias(
            "similar"
        )
        total_size = expr("size + similar.size")
        hamming_distance = expr(
            " + ".join(
                f"bit_count({word} ^ similar.{word})" for word in _PARITY_COLUMNS
            )
        )
        return (
            skew_join(left, right.select("token", right_struct), ["token"])
            .filter(meets_threshold(least("rest", "similar.rest"), total_size))
            .filter(meets_threshold((total_size - hamming_distance) / 2, total_size))
            .selectExpr("script_id", "similar.script_id AS similar_script_id")
        )

    in_short_prefix = meets_threshold(col("rest"), 2 * col("size"))
    return join_on_token(unmatched.filter(in_short_prefix), flagged).union(
        join_on_token(
            unmatched.filter(~in_short_prefix), flagged.filter(in_short_prefix)
        )
    )


def _find_best_matches(
    pairs: DataFrame, scripts: DataFrame, threshold: float
) -> DataFrame:
    unflagged = scripts.filter("NOT is_flagged").selectExpr(
        "script_id", "shingles AS ours"
    )
    flagged = scripts.filter("is_flagged").selectExpr(
        "script_id AS similar_script_id", "shingles AS theirs"
    )
    pairs = pairs.distinct().repartition(
        get_task_count(pairs.sparkSession), *pairs.columns
    )
    return (
        skew_join(
            skew_join(pairs, unflagged, ["script_id"]), flagged, ["similar_script_id"]
        )
        .select(
            "*", with_pushdown_barrier(shared=size(array_intersect("ours", "theirs")))
        )
        .withColumn("similarity", expr("shared / (size(ours) + size(theirs) - shared)"))
        .filter(col("similarity") >= threshold)
        .groupBy("script_id")
        .agg(F.max(struct("similarity", "similar_script_id")).alias("best"))
        .select("script_id", "best.similar_script_id", "best.similarity")
    )
