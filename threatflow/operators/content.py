"""Identify assets by content hash: duplicates share an ID, and changed content gets a new one.

Payloads are hashed at read time, so only those needed as model input are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    raise_error,
    struct,
    when,
)

from threatflow.functions.timegrid import timestamp_lit
from threatflow.operators.dimensions import ASSET_KEY
from threatflow.operators.extraction import fingerprint
from threatflow.operators.scoring import apply_model_to_parts
from threatflow.operators.skew import lookup_join, skew_join, with_lag_by_key
from threatflow.session import materialize
from threatflow.sources import schemas

# Vote weights of a stored flag and an analyst finding when scoring content by its known copies.
FLAG_VOTES = 2
FINDING_VOTES = 6
# The 32-bit Fibonacci hashing multiplier.
_GOLDEN_RATIO_MULTIPLIER = 0x9E3779B1


def build_fetch_log(
    external_log: DataFrame, downloads: DataFrame | None = None
) -> DataFrame:
    """Union an external fetch log with our own downloads to build the ``fetches`` input."""
    external_log = external_log.withColumns(
        {"part": lit(0), "content_id": lit(None).cast("string")}
    )
    return (
        external_log
        if downloads is None
        else external_log.union(downloads.select(*external_log.columns))
    )


def successful_fetches(fetches: DataFrame) -> DataFrame:
    """Return the successful fetches, with ``content_id`` in place of the payload."""
    return fetches.filter("http_status = 200 AND payload IS NOT NULL").select(
        "fetch_id",
        "url",
        "fetched_ts",
        coalesce("content_id", fingerprint("payload")).alias("content_id"),
        expr("length(payload) = 0 AS is_empty"),
    )


def current_content(fetches: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the latest successful fetch for each URL. ``asset_id`` is the URL's fingerprint."""
    if as_of is not None:
        fetches = fetches.filter(col("fetched_ts") <= timestamp_lit(as_of))
    latest_fetch = F.max(struct("fetched_ts", "fetch_id", "content_id", "is_empty"))
    return (
        successful_fetches(fetches)
        .groupBy("url")
        .agg(latest_fetch.alias("newest"))
        .select("url", fingerprint("url").alias("asset_id"), "newest.*")
    )


def content_asset_ids(
    observed_assets: DataFrame, fetches: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each observed asset's content ID and the number of assets of its kind that share it.

    Inline scripts, whose ID already identifies their content, and URLs that were never fetched use
    their ``asset_id`` as the content ID.
    """
    is_fetched = "content_id IS NOT NULL AND is_inline IS NOT true"
    asset_content = materialize(
        observed_assets.join(
            current_content(fetches, as_of), "asset_id", "left"
        ).selectExpr(
            *ASSET_KEY,
            f"if({is_fetched}, content_id, asset_id) AS content_id",
            f"if({is_fetched}, fetched_ts, NULL) AS fetched_ts",
        )
    )
    copy_counts = asset_content.groupBy("kind", "content_id").agg(
        count("*").alias("copies")
    )
    return skew_join(asset_content, copy_counts, ["kind", "content_id"]).select(
        *asset_content.columns, "copies"
    )


def join_payload_parts(df: DataFrame, fetches: DataFrame) -> DataFrame:
    """Join each row to every ``part`` and ``payload`` of its ``fetch_id``.

    Parts are never concatenated, because a malicious server controls the size of a download.
    """
    return lookup_join(fetches.select("fetch_id", "part", "payload"), df, ["fetch_id"])


def with_byte_grams(df: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add ``byte_grams``: the distinct 20-bit hashes of all byte 4-grams in each row's payload."""

    def hash_byte_grams(parts: Iterator[bytes]) -> np.ndarray:
        hashes, buffer = np.zeros(0, np.uint32), b""
        for part in parts:
            buffer = buffer[-3:] + part
            ngrams = np.ndarray((max(len(buffer) - 3, 0),), "<u4", buffer, strides=(1,))
            hashes = np.union1d(
                hashes, ngrams * np.uint32(_GOLDEN_RATIO_MULTIPLIER) >> np.uint32(12)
            )
        return hashes.astype(np.int32)

    parts = join_payload_parts(df.select("fetch_id"), fetches)
    grams_df = apply_model_to_parts(
        parts, ["fetch_id"], lambda: hash_byte_grams, "byte_grams array<int>"
    )
    grams_on_success = when(col("failure").isNull(), col("byte_grams"))
    byte_grams = grams_on_success.otherwise(raise_error(col("failure"))).alias(
        "byte_grams"
    )
    return df.join(grams_df.select("fetch_id", byte_grams), "fetch_id")


def _find_content_changes(fetches: DataFrame) -> DataFrame:
    return with_lag_by_key(
        successful_fetches(fetches),
        ["url"],
        order=["fetched_ts", "fetch_id"],
        values=["content_id"],
    ).filter("content_id != previous.content_id")


def swapped_assets(fetches: DataFrame, assets: DataFrame, as_of: datetime) -> DataFrame:
    """Return assets whose content changed after their verdict, with the latest successful fetch."""
    changes = _find_content_changes(
        fetches.filter(col("fetched_ts") <= timestamp_lit(as_of))
    )
    latest_changes = changes.groupBy("url").agg(F.max("fetched_ts").alias("swapped_ts"))
    latest_content = current_content(fetches, as_of).select(
        "url", "fetch_id", "content_id"
    )
    return (
        assets.filter("is_inline IS NOT true")
        .join(
            latest_changes.join(latest_content, "url").withColumnRenamed(
                "url", "asset_ref"
            ),
            "asset_ref",
        )
        .filter("assessed_ts IS NULL OR assessed_ts < swapped_ts")
        .withColumnRenamed("is_suspicious", "was_suspicious")
        .select(*schemas.SWAP_QUEUE)
    )


def content_swaps(fetches: DataFrame, assets: DataFrame) -> DataFrame:
    """Return fetches whose content differs from the URL's previous fetch, flagging stale verdicts."""
    earliest_assessments = assets.groupBy(fingerprint("asset_ref").alias("url_id")).agg(
        F.min("assessed_ts").alias("assessed_ts")
    )
    changes = _find_content_changes(fetches).withColumn("url_id", fingerprint("url"))
    return skew_join(changes, earliest_assessments, ["url_id"], "left").selectExpr(
        "fetch_id",
        "url",
        "fetched_ts",
        "previous.content_id AS old_content_id",
        "content_id AS new_content_id",
        "coalesce(assessed_ts < fetched_ts, false) AS verdict_outdated",
    )


def suspicious_content_copies(fetches: DataFrame, assets: DataFrame) -> DataFrame:
    """Return unflagged URLs whose current content is byte-identical to that of a flagged URL."""
    flagged_assets = (
        assets.filter("is_suspicious")
        .groupBy(fingerprint("asset_ref").alias("asset_id"))
        .agg(F.max("threat_score").alias("threat_score"))
    )
    latest_content = current_content(fetches).filter("NOT is_empty")
    flagged_content = (
        latest_content.join(flagged_assets, "asset_id")
        .groupBy("content_id")
        .agg(
            count("*").alias("flagged_copies"),
            F.max("threat_score").alias("max_threat"),
        )
    )
    unflagged_urls = latest_content.join(flagged_assets, "asset_id", "left_anti")
    return skew_join(unflagged_urls, flagged_content, ["content_id"]).select(
        "url", "content_id", "flagged_copies", "max_threat"
    )


def score_by_content_matches(
    queue: DataFrame,
    assets: DataFrame,
    findings: DataFrame,
    fetches: DataFrame,
    run_ts: datetime,
) -> DataFrame:
    """Score queued assets using the labels of other assets with identical content.

    A phishing kit copies the same brand logo to each of its sites, under a new URL each time. Every
    copy with an analyst finding or a stored flag casts a weighted vote, and ``malicious_share`` is
    the malicious fraction, smoothed with a prior of one benign vote. Queued assets with no such copy
    are omitted.
    """
    latest_content = current_content(fetches, run_ts).filter("NOT is_empty")
    content_ids = latest_content.select("asset_id", "content_id")
    votes = (
        assets.select(*ASSET_KEY, "is_suspicious")
        .join(findings, ASSET_KEY, "full")
        .selectExpr(
            *ASSET_KEY,
            "coalesce(is_malicious, is_suspicious) AS is_against",
            f"if(is_malicious IS NULL, {FLAG_VOTES}, {FINDING_VOTES}) AS votes",
        )
        .filter("is_against IS NOT NULL")
    )
    reputation = (
        votes.join(content_ids, "asset_id")
        .groupBy("kind", "content_id")
        .agg(
            count("*").alias("known_copies"),
            count_if("is_against").alias("malicious_copies"),
            expr("sum(if(is_against, votes, 0)) / (sum(votes) + 1) AS malicious_share"),
        )
    )
    queued_content = queue.select(*ASSET_KEY).join(content_ids, "asset_id")
    return skew_join(queued_content, reputation, ["kind", "content_id"]).drop(
        "content_id"
    )
