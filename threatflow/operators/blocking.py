"""Domain blocking decisions and their severity levels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, lit, when

from threatflow.config import DEFAULT_SETTINGS, SeverityScale
from threatflow.functions.severity import (
    classify_severity,
    severity_name,
    severity_rank,
)
from threatflow.functions.timegrid import timestamp_lit
from threatflow.operators.skew import lookup_join
from threatflow.sources import schemas


def image_severity(scale: SeverityScale) -> Column:
    """Classify a domain's image severity. A traffic spike escalates a high score to critical."""
    return _domain_severity("max_image_threat", col("traffic_anomaly"), scale)


def script_severity(scale: SeverityScale) -> Column:
    """Classify a domain's script severity.

    Inline code runs directly in the page, so it escalates a high score just as a traffic spike does.
    """
    should_escalate = col("traffic_anomaly") | col("has_inline_suspect")
    return _domain_severity("max_script_threat", should_escalate, scale)


def _domain_severity(
    score_column: str, should_escalate: Column, scale: SeverityScale
) -> Column:
    is_high_score = col(score_column) >= scale.high_score
    return classify_severity(
        critical=(col("signal_count") >= scale.critical_signals)
        | (is_high_score & should_escalate),
        high=col("has_both_image_and_script") | is_high_score,
        medium=col(score_column) >= scale.medium_score,
        low=lit(True),
    )


def block_by_image(
    signals: DataFrame,
    run_ts: datetime,
    scale: SeverityScale = DEFAULT_SETTINGS.severity,
) -> DataFrame:
    """Return the domains in a signals snapshot that host a suspicious image, with the evidence."""
    return (
        signals.filter("suspicious_image_count > 0")
        .withColumns(
            {"snapshot_ts": timestamp_lit(run_ts), "severity": image_severity(scale)}
        )
        .select(*schemas.IMAGE_BLOCKS)
    )


def block_by_script(
    signals: DataFrame,
    run_ts: datetime,
    scale: SeverityScale = DEFAULT_SETTINGS.severity,
) -> DataFrame:
    """Return the domains in a signals snapshot that host a suspicious script, with the evidence."""
    return (
        signals.filter("suspicious_script_count > 0")
        .withColumns(
            {"snapshot_ts": timestamp_lit(run_ts), "severity": script_severity(scale)}
        )
        .select(*schemas.SCRIPT_BLOCKS)
    )


def domain_blocklist(
    signals: DataFrame, scale: SeverityScale = DEFAULT_SETTINGS.severity
) -> DataFrame:
    """Return one row per blocked domain, with the higher of its image and script severities."""
    severities_df = signals.withColumns(
        {
            "image_severity": when(
                col("suspicious_image_count") > 0, image_severity(scale)
            ),
            "script_severity": when(
                col("suspicious_script_count") > 0, script_severity(scale)
            ),
        }
    )
    max_rank = greatest(
        severity_rank("image_severity"), severity_rank("script_severity")
    )
    return severities_df.withColumn("severity", severity_name(max_rank)).select(
        *schemas.BLOCKLIST
    )


def build_domain_states(
    signals: DataFrame, image_blocks: DataFrame, script_blocks: DataFrame
) -> DataFrame:
    """Join each domain's signal summary with the highest severity of its stored block decisions."""
    decisions = image_blocks.select("domain", "severity").union(
        script_blocks.select("domain", "severity")
    )
    max_severity = severity_name(F.max(severity_rank("severity"))).alias("severity")
    return (
        signals.withColumnRenamed("max_overall_threat", "max_threat")
        .select(*schemas.LIVE_DOMAINS)
        .join(decisions.groupBy("domain").agg(max_severity), "domain")
    )


def exposed_users(views: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return the users who viewed a blocklisted domain, with the highest severity per user."""
    blocked_domains = blocklist.select(
        "domain", severity_rank("severity").alias("rank")
    )
    user_views = views.filter("user_id IS NOT NULL").selectExpr(
        "domain",
        "user_id",
        "1L AS views",
        "view_ts AS first_view_ts",
        "view_ts AS last_view_ts",
    )
    view_count = F.sum("views").alias("views")
    time_range_aggs = (
        F.min("first_view_ts").alias("first_view_ts"),
        F.max("last_view_ts").alias("last_view_ts"),
    )

    def aggregate_by_domain_and_user(df: DataFrame) -> DataFrame:
        return df.groupBy("domain", "user_id").agg(view_count, *time_range_aggs)

    return (
        lookup_join(
            user_views,
            blocked_domains,
            ["domain"],
            combine=aggregate_by_domain_and_user,
        )
        .groupBy("user_id")
        .agg(
            view_count,
            count_distinct("domain").alias("blocked_domains"),
            severity_name(F.max("rank")).alias("worst_severity"),
            *time_range_aggs,
        )
    )
