"""SMS operators: domain extraction, blocking decisions and visit attribution."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    expr,
    posexplode,
    posexplode_outer,
    sort_array,
    try_divide,
    when,
)

from threatflow.config import DEFAULT_SETTINGS, Settings, SeverityScale
from threatflow.functions.arrays import null_if_empty, rows_of
from threatflow.functions.domains import domain_tokens, deobfuscate, without_www
from threatflow.functions.severity import classify_severity
from threatflow.functions.timegrid import (
    HOUR,
    timestamp_lit,
    period_index,
    add_duration,
    in_time_range,
)
from threatflow.operators.dimensions import explode_asset_domains
from threatflow.operators.skew import lookup_join, skew_join
from threatflow.sources import schemas

# Attribution window: how long after a message a visit to a mentioned domain is attributed to it.
LURE_WINDOW = HOUR


def extract_sms_domains(sms: DataFrame, keep_all: bool = False) -> DataFrame:
    """Return one row per domain-like token in each message.

    With ``keep_all``, messages without any tokens are kept with a null token.
    """
    explode = posexplode_outer if keep_all else posexplode
    tokens = sms.select(
        "*", explode(domain_tokens("raw_text")).alias("position", "domain")
    )
    return tokens.selectExpr(
        "sms_id", "received_ts", "user_id", "position + 1 AS token_no", "domain"
    )


def build_message_decisions(
    mentions: DataFrame,
    signals: DataFrame,
    scale: SeverityScale = DEFAULT_SETTINGS.severity,
    strip_www: bool = False,
    distinct_hits: bool = False,
) -> DataFrame:
    """Build one decision per message from :func:`extract_sms_domains` rows and a signals snapshot.

    Tokens are matched to domains exactly, ignoring a leading ``www.`` if ``strip_www`` is set.
    ``suspicious_domains`` has one entry per match, and is deduplicated with ``distinct_hits``.
    ``tokens`` holds all distinct tokens so that the message can be re-evaluated later.
    """
    join_key = without_www("domain") if strip_www else col("domain")
    suspects = signals.select(
        join_key.alias("name"),
        col("domain").alias("hit"),
        "max_overall_threat",
        "signal_count",
    )
    collect = collect_set if distinct_hits else collect_list
    messages = (
        lookup_join(mentions.withColumn("name", join_key), suspects, ["name"], "left")
        .groupBy("sms_id")
        .agg(
            F.max("received_ts").alias("received_ts"),
            F.max("user_id").alias("user_id"),
            (count("hit") > 0).alias("should_block"),
            null_if_empty(sort_array(collect("hit"))).alias("suspicious_domains"),
            F.max("max_overall_threat").alias("max_threat"),
            F.max("signal_count").alias("max_signal_count"),
            sort_array(collect_set("domain")).alias("tokens"),
        )
    )
    severity = classify_severity(
        critical=col("max_signal_count") >= scale.critical_signals,
        high=col("max_threat") >= scale.high_score,
        medium=col("max_threat") >= scale.medium_score,
        low=col("should_block"),
    )
    return messages.withColumn("severity", severity)


def sms_blocking(
    sms: DataFrame,
    signals: DataFrame,
    run_ts: datetime,
    settings: Settings = DEFAULT_SETTINGS,
    keep_all: bool = False,
    strip_www: bool = False,
) -> DataFrame:
    """Return blocking decisions for the messages received in the run's lookback window."""
    recent_sms = sms.filter(
        in_time_range("received_ts", run_ts - settings.sms_lookback, run_ts)
    )
    decisions = build_message_decisions(
        extract_sms_domains(recent_sms, keep_all), signals, settings.severity, strip_www
    )
    return decisions.withColumn("snapshot_ts", timestamp_lit(run_ts)).select(
        *schemas.SMS_BLOCKS
    )


def rescan_messages(
    sms: DataFrame, signals: DataFrame, scale: SeverityScale = DEFAULT_SETTINGS.severity
) -> DataFrame:
    """Re-evaluate messages of any age, ignoring a leading ``www.`` and keeping those without links."""
    mentions = extract_sms_domains(sms, keep_all=True)
    decisions = build_message_decisions(
        mentions, signals, scale, strip_www=True, distinct_hits=True
    )
    return decisions.drop("received_ts", "user_id", "tokens")


def find_obfuscated_domains(sms: DataFrame, suspects: DataFrame) -> DataFrame:
    """Return the suspect domains that appear in a message only after deobfuscation."""
    obfuscated_domains = array_except(
        domain_tokens(deobfuscate("raw_text")), domain_tokens("raw_text")
    )
    mentions = sms.select(
        "sms_id", F.explode(obfuscated_domains).alias("domain")
    ).distinct()
    return skew_join(mentions, suspects, ["domain"]).select(
        "sms_id", "domain", "max_threat"
    )


def domain_coverage(sms: DataFrame, assets: DataFrame) -> DataFrame:
    """Return each mentioned domain's reach and coverage: ``suspect``, ``assessed`` or ``unknown``."""
    mention_stats = (
        extract_sms_domains(sms)
        .groupBy("domain")
        .agg(
            count_distinct("sms_id").alias("messages"),
            count_distinct("user_id").alias("recipients"),
            F.min("received_ts").alias("first_received_ts"),
            F.max("received_ts").alias("last_received_ts"),
        )
    )
    coverage = expr("if(bool_or(is_suspicious), 'suspect', 'assessed') AS coverage")
    assessed_domains = explode_asset_domains(assets).groupBy("domain").agg(coverage)
    return mention_stats.join(assessed_domains, "domain", "left").fillna(
        "unknown", "coverage"
    )


def addressed_mentions(sms: DataFrame) -> DataFrame:
    """Extract domain mentions from messages with a non-null recipient and timestamp."""
    valid_sms = sms.filter("user_id IS NOT NULL AND received_ts IS NOT NULL")
    return extract_sms_domains(valid_sms).select(*schemas.MENTIONS)


def filter_lure_mentions(sms: DataFrame, suspects: DataFrame) -> DataFrame:
    """Filter :func:`addressed_mentions` to suspect domains."""
    return lookup_join(addressed_mentions(sms), suspects.select("domain"), ["domain"])


def filter_suspect_visits(views: DataFrame, suspects: DataFrame) -> DataFrame:
    """Return the views of suspect domains that have a non-null user and timestamp."""
    visits = views.filter("user_id IS NOT NULL AND view_ts IS NOT NULL")
    return lookup_join(
        visits.select("domain", "user_id", "view_ts"),
        suspects.select("domain"),
        ["domain"],
    )


def lure_time_bucket(ts_col: str) -> Column:
    """Return the index of a timestamp's bucket, using ``LURE_WINDOW`` as the bucket width.

    An attributed visit always falls in the same bucket as its message or in the next one.
    """
    return period_index(ts_col, LURE_WINDOW)


def join_mentions_to_visits(mentions: DataFrame, visits: DataFrame) -> DataFrame:
    """Join each mention to its recipient's views of the domain within ``LURE_WINDOW``."""
    message_bucket = lure_time_bucket("received_ts")
    mentions = mentions.withColumn(
        "period", F.explode(array(message_bucket, message_bucket + 1))
    )
    visits = visits.withColumn("period", lure_time_bucket("view_ts"))
    return (
        skew_join(visits, mentions, ["domain", "user_id", "period"])
        .filter("view_ts >= received_ts")
        .filter(col("view_ts") < add_duration("received_ts", LURE_WINDOW))
        .select(*schemas.LURE_VISITS)
    )


def lure_funnel(sms: DataFrame, views: DataFrame, suspects: DataFrame) -> DataFrame:
    """Count, per suspect domain, the messages and recipients with a visit within ``LURE_WINDOW``.

    Visits are pre-aggregated to avoid a many-to-many join. A message led to a visit if and only if
    the last visit in its own bucket is at or after it, or the first visit in the next bucket is
    within the window.
    """
    visit_bucket = lure_time_bucket("view_ts")
    bucket_rows = rows_of(
        [
            {"period": visit_bucket, "is_own": True},
            {"period": visit_bucket - 1, "is_own": False},
        ]
    )
    join_keys = ["domain", "user_id", "period"]
    visit_bounds = (
        filter_suspect_visits(views, suspects)
        .select("*", bucket_rows)
        .groupBy(*join_keys)
        .agg(
            expr("max(view_ts) FILTER (WHERE is_own) AS last_in_period"),
            expr("min(view_ts) FILTER (WHERE NOT is_own) AS first_in_next"),
        )
    )
    messages = filter_lure_mentions(sms, suspects).withColumn(
        "period", lure_time_bucket("received_ts")
    )
    has_visit = (col("last_in_period") >= col("received_ts")) | (
        col("first_in_next") < add_duration("received_ts", LURE_WINDOW)
    )
    return (
        skew_join(messages, visit_bounds, join_keys, "left")
        .groupBy("domain")
        .agg(
            count_distinct("sms_id").alias("messages"),
            count_distinct("user_id").alias("recipients"),
            count_distinct(when(has_visit, col("sms_id"))).alias("followed_messages"),
            count_distinct(when(has_visit, col("user_id"))).alias("visitors"),
        )
        .withColumn("visit_rate", try_divide("visitors", "recipients"))
    )
