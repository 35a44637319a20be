"""Resolve short links through their recorded redirects and flag the messages that contain them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_set,
    explode,
    expr,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from threatflow.functions.arrays import null_if_empty
from threatflow.functions.domains import normalize_domain, short_link_tokens
from threatflow.operators.skew import skew_join
from threatflow.session import materialize_iteration


def resolve_short_links(lookups: DataFrame) -> DataFrame:
    """Follow each link's latest redirects and classify it as ``resolved``, ``dead`` or ``loop``.

    Uses pointer jumping: each iteration joins an active path to the path starting at its current
    URL, which doubles its length, so a chain of n links takes about log2(n) iterations. As long as
    any path can still terminate, the shortest such path does so in the next iteration. If an
    iteration terminates no path, only loops remain.
    """
    latest_url = F.max(struct("checked_ts", "target_url"))["target_url"]
    active_paths = materialize_iteration(
        lookups.groupBy("short_link")
        .agg(latest_url.alias("url"))
        .selectExpr("short_link", "url", "1L AS hops", "false AS has_ended")
    )
    finished_paths: list[DataFrame] = []
    while True:
        advanced = materialize_iteration(
            _advance(
                active_paths, reduce(DataFrame.union, finished_paths, active_paths)
            )
        )
        finished_paths.append(advanced.filter("has_ended"))
        active_paths = advanced.filter("NOT has_ended")
        should_continue = advanced.agg(
            bool_or("has_ended") & ~bool_and("has_ended")
        ).first()[0]
        if not should_continue:
            break
    all_paths = reduce(DataFrame.union, finished_paths, active_paths)
    is_resolved = expr("has_ended AND url IS NOT NULL")
    outcome = (
        when(is_resolved, "resolved").when(col("has_ended"), "dead").otherwise("loop")
    )
    return all_paths.select(
        "short_link",
        outcome.alias("outcome"),
        when(is_resolved, col("hops").cast("int")).alias("hops"),
        when(is_resolved, col("url")).alias("final_url"),
    ).withColumn("final_domain", normalize_domain("final_url"))


def _advance(active_paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    current_paths = active_paths.withColumn(
        "link", regexp_replace("url", "^https?://", "")
    )
    next_paths = all_paths.selectExpr(
        "short_link AS link", "struct(url, hops, has_ended) AS onward"
    )
    return skew_join(current_paths, next_paths, ["link"], "left").selectExpr(
        "short_link",
        "if(onward IS NULL, url, onward.url) AS url",
        "hops + coalesce(onward.hops, 0) AS hops",
        "coalesce(onward.has_ended, true) AS has_ended",
    )


def flag_short_link_messages(
    sms: DataFrame, resolved_links: DataFrame, suspects: DataFrame
) -> DataFrame:
    """Return each message with a known short link and the suspect domains its links resolve to."""
    suspect_lookup = suspects.selectExpr("domain AS final_domain", "domain AS suspect")
    links = skew_join(resolved_links, suspect_lookup, ["final_domain"], "left")
    mentions = sms.select(
        "sms_id", explode(short_link_tokens("raw_text")).alias("short_link")
    )
    return (
        skew_join(mentions.distinct(), links, ["short_link"])
        .groupBy("sms_id")
        .agg(
            expr("int(count(*)) AS links"),
            expr("int(count_if(outcome != 'resolved')) AS unresolved_links"),
            null_if_empty(sort_array(collect_set("suspect"))).alias(
                "suspicious_domains"
            ),
            expr("count(suspect) > 0 AS should_block"),
        )
    )
