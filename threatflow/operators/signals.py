"""Per-domain threat signals: suspicious images, suspicious scripts and traffic anomalies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    count_if,
    desc_nulls_last,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from threatflow.functions.arrays import with_pushdown_barrier, null_if_empty
from threatflow.functions.timegrid import timestamp_lit
from threatflow.operators.dimensions import (
    ASSET_KEY,
    explode_asset_domains,
    domain_count,
)
from threatflow.operators.skew import explode_balanced, with_row_number_by_key
from threatflow.sources import schemas


def suspect_domains(assets: DataFrame) -> DataFrame:
    """Return domains hosting a suspicious asset, with their max score. Traffic is not a factor."""
    listings = explode_asset_domains(assets.filter("is_suspicious"))
    return listings.groupBy("domain").agg(F.max("threat_score").alias("max_threat"))


def image_signals(assets: DataFrame) -> DataFrame:
    """Return the count, max score, IDs and URLs of each domain's suspicious images."""
    images = _explode_suspicious_assets(assets.filter("kind = 'image'"))
    return _aggregate_evidence(images).select("domain", *schemas.IMAGE_EVIDENCE)


def script_signals(assets: DataFrame) -> DataFrame:
    """Return the count, max score, IDs, refs and inline flag of suspicious scripts per domain."""
    scripts = _explode_suspicious_assets(assets.filter("kind = 'script'"))
    return _aggregate_evidence(scripts).select("domain", *schemas.SCRIPT_EVIDENCE)


def _explode_suspicious_assets(assets: DataFrame) -> DataFrame:
    """Return one row per suspicious asset and ``domain``, keeping duplicate array entries."""
    suspicious = assets.filter("is_suspicious")
    if "domains" not in assets.columns:
        return suspicious
    return explode_balanced(suspicious, "domains", array_compact("domains"), "domain")


def _aggregate_evidence(listings: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate image and script evidence by domain and ``group_columns``.

    IDs and refs are sorted as pairs to keep the arrays aligned. Spark prunes them if unused.
    """

    def build_aggregates(kind: str, refs_column: str) -> list[Column]:
        matches_kind = col("kind") == kind
        pairs = collect_list(when(matches_kind, struct("asset_id", "asset_ref")))
        sorted_pairs = null_if_empty(sort_array(pairs))
        return [
            count_if(matches_kind).alias(f"suspicious_{kind}_count"),
            F.max(when(matches_kind, col("threat_score"))).alias(f"max_{kind}_threat"),
            sorted_pairs["asset_id"].alias(f"{kind}_ids"),
            sorted_pairs["asset_ref"].alias(refs_column),
        ]

    return listings.groupBy("domain", *group_columns).agg(
        *build_aggregates("image", "image_urls"),
        *build_aggregates("script", "script_refs"),
        expr("bool_or(is_inline <=> true) AS has_inline_suspect"),
    )


def domain_signals(
    assets: DataFrame, anomalies: DataFrame, snapshot_ts: datetime
) -> DataFrame:
    """Return one wide row per suspect domain. ``anomalies`` must come from a single traffic run.

    ``assets`` has either a ``domains`` array or one row per ``domain``.
    """
    anomalous_domains = anomalies.filter("is_anomaly").selectExpr(
        "domain", "true AS traffic_anomaly"
    )
    return _with_signal_totals(
        _aggregate_evidence(_explode_suspicious_assets(assets))
        .join(anomalous_domains, "domain", "left")
        .fillna(False, "traffic_anomaly")
        .withColumn("snapshot_ts", timestamp_lit(snapshot_ts))
    )


def historical_signals(listings: DataFrame) -> DataFrame:
    """Compute signals per ``snapshot_ts`` from replayed suspicious listings, ignoring traffic."""
    evidence = _aggregate_evidence(listings, "snapshot_ts")
    return _with_signal_totals(evidence.withColumn("traffic_anomaly", lit(False)))


def _with_signal_totals(evidence: DataFrame) -> DataFrame:
    has_image = col("suspicious_image_count") > 0
    has_script = col("suspicious_script_count") > 0
    image_threat = coalesce("max_image_threat", lit(0.0))
    script_threat = coalesce("max_script_threat", lit(0.0))
    signals = (has_image, has_script, col("traffic_anomaly"))
    return evidence.withColumns(
        {
            "signal_count": sum(signal.cast("int") for signal in signals),
            "combined_threat": image_threat + script_threat,
            "has_both_image_and_script": has_image & has_script,
            "max_overall_threat": greatest(image_threat, script_threat),
        }
    ).select(*schemas.SIGNALS)


def rank_block_evidence(assets: DataFrame) -> DataFrame:
    """Return one row per suspect domain and suspicious asset, ranked by descending threat score.

    Unlike the array columns in the signals, this format scales to any number of assets per domain.
    """
    other_domain_count = with_pushdown_barrier(other_domains=domain_count() - 1)
    suspicious = assets.filter("is_suspicious").select("*", other_domain_count)
    listings = explode_asset_domains(suspicious).select(
        "domain", *ASSET_KEY, "asset_ref", "threat_score", "other_domains"
    )
    rank_order = [desc_nulls_last("threat_score"), *ASSET_KEY]
    ranked = with_row_number_by_key(listings, ["domain"], rank_order, "evidence_rank")
    return ranked.withColumn("evidence_rank", col("evidence_rank").cast("int"))
