"""Exposure reports: where assets are served, detection lag, and gaps in blocking coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    when,
)

from threatflow.functions.domains import url_host
from threatflow.functions.timegrid import seconds_between, utc_date
from threatflow.operators.dimensions import (
    ASSET_KEY,
    explode_asset_domains,
    asset_placements,
)
from threatflow.operators.extraction import asset_sightings, count_assets_in_views
from threatflow.operators.signals import suspect_domains
from threatflow.operators.skew import lookup_join, skew_join
from threatflow.session import materialize


def _with_flag_status(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Add ``is_flagged``, which is null for an asset without a dimension row."""
    status = assets.selectExpr(*ASSET_KEY, "is_suspicious <=> true AS is_flagged")
    return skew_join(df, status, ASSET_KEY, "left")


def known_asset_new_domains(sighting_counts: DataFrame, assets: DataFrame) -> DataFrame:
    """Return sightings of suspicious assets on domains not yet listed in their dimension row."""
    suspicious = assets.filter("is_suspicious").select(
        *ASSET_KEY, "threat_score", "domains"
    )
    placements = skew_join(
        asset_placements(sighting_counts), suspicious.drop("domains"), ASSET_KEY
    )
    new_placements = placements.join(
        explode_asset_domains(suspicious), [*ASSET_KEY, "domain"], "left_anti"
    )
    suspects = suspect_domains(assets).selectExpr("domain", "true AS is_suspect")
    return skew_join(new_placements, suspects, ["domain"], "left").selectExpr(
        *ASSET_KEY,
        "domain",
        "threat_score",
        "first_seen_ts",
        "sightings",
        "is_suspect IS NOT NULL AS already_suspect",
    )


def assessment_load_daily(views: DataFrame, assets: DataFrame) -> DataFrame:
    """Count sightings and distinct, new and unassessed new assets per date and asset type."""
    dated_views = views.filter("view_ts IS NOT NULL").withColumn(
        "view_date", utc_date("view_ts")
    )
    first_date = F.min("view_date").over(Window.partitionBy("asset_type", "asset_id"))
    daily_assets = (
        count_assets_in_views(dated_views, "view_date")
        .groupBy(
            *ASSET_KEY, coalesce("script_type", "kind").alias("asset_type"), "view_date"
        )
        .agg(F.sum("sightings").alias("sightings"))
        .withColumn("is_new", col("view_date") == first_date)
    )
    return (
        _with_flag_status(daily_assets, assets)
        .groupBy("view_date", "asset_type")
        .agg(
            F.sum("sightings").alias("sightings"),
            count("*").alias("assets"),
            count_if("is_new").alias("new_assets"),
            expr("count_if(is_new AND is_flagged IS NULL) AS unassessed_new_assets"),
        )
    )


def third_party_hosts(sighting_counts: DataFrame, assets: DataFrame) -> DataFrame:
    """Count sightings, embedding domains and assets by status for each third-party host."""
    third_party_assets = (
        sighting_counts.filter("script_type IS DISTINCT FROM 'inline'")
        .withColumn("host", url_host("asset_ref"))
        .filter("host != '' AND host != domain")
    )
    # Grouping sets produce the (host, domain) and (host, asset) rows in a single pass.
    domains_and_assets = third_party_assets.groupingSets(
        [("host", "domain"), ("host", *ASSET_KEY)], "host", "domain", *ASSET_KEY
    ).agg(F.sum("sightings").alias("sightings"))
    return (
        _with_flag_status(domains_and_assets, assets)
        .groupBy("host")
        .agg(
            expr("sum(sightings) FILTER (WHERE domain IS NOT NULL) AS sightings"),
            count("domain").alias("embedding_domains"),
            count("asset_id").alias("assets"),
            count_if("is_flagged").alias("suspicious_assets"),
            expr("count(asset_id) - count(is_flagged) AS unassessed_assets"),
        )
    )


def detection_lag(views: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Measure how long and how widely each ever-flagged asset was served before its first flag."""
    flagged = (
        verdicts.filter("is_suspicious")
        .groupBy(*ASSET_KEY)
        .agg(F.min("assessed_ts").alias("first_flagged_ts"))
    )
    sightings = asset_sightings(views.filter("view_ts IS NOT NULL")).select(
        *ASSET_KEY, "domain", "user_id", "view_ts"
    )
    is_before_flag = col("view_ts") < col("first_flagged_ts")
    first_seen = F.min("view_ts")
    first_flagged = F.min("first_flagged_ts")
    return (
        lookup_join(sightings, flagged, ASSET_KEY)
        .groupBy(*ASSET_KEY)
        .agg(
            first_seen.alias("first_seen_ts"),
            first_flagged.alias("first_flagged_ts"),
            greatest(seconds_between(first_seen, first_flagged), lit(0)).alias(
                "lag_seconds"
            ),
            count_if(is_before_flag).alias("early_sightings"),
            count_distinct(when(is_before_flag, col("domain"))).alias("early_domains"),
            count_distinct(when(is_before_flag, col("user_id"))).alias("early_users"),
        )
    )


def traffic_only_watchlist(
    views: DataFrame, anomalies: DataFrame, assets: DataFrame
) -> DataFrame:
    """Return non-suspect domains with a traffic spike in one run, with asset counts by status.

    Assets are extracted only from the pages of those domains.
    """
    watchlist = materialize(
        anomalies.filter("is_anomaly")
        .join(suspect_domains(assets), "domain", "left_anti")
        .select("domain", "last_hour_views", "avg_hourly_views_30d")
    )
    pages = lookup_join(views, watchlist.select("domain"), ["domain"])
    domain_assets = count_assets_in_views(pages).select("domain", *ASSET_KEY).distinct()
    counts = (
        _with_flag_status(domain_assets, assets)
        .groupBy("domain")
        .agg(
            count("*").alias("assets"),
            expr("count_if(is_flagged IS NULL) AS unassessed_assets"),
            count_if("is_flagged").alias("flagged_elsewhere"),
        )
    )
    return watchlist.join(counts, "domain", "left").fillna(0, counts.columns[1:])
