"""Campaign clustering and risk propagation on the graph of domains that share assets.

An asset on n domains adds n edges rather than all n * n domain pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    bool_or,
    coalesce,
    count,
    expr,
    sha2,
    to_json,
    unhex,
)

from threatflow.functions.arrays import with_pushdown_barrier
from threatflow.operators.dimensions import explode_asset_domains, normalize_domains
from threatflow.operators.graphs import connected_components
from threatflow.operators.skew import repeated_join, skew_join
from threatflow.session import materialize

# Number of risk propagation steps between checkpoints, which truncate the lineage.
_STEPS_PER_CHECKPOINT = 2


def campaign_clusters(assets: DataFrame) -> DataFrame:
    """Cluster suspect domains into campaigns: connected components linked by suspicious assets."""
    suspicious_assets = assets.filter("is_suspicious").select(
        "domains", "threat_score", with_pushdown_barrier(anchor=array_min("domains"))
    )
    asset_domains = explode_asset_domains(suspicious_assets)
    components = connected_components(
        asset_domains.selectExpr("domain AS node", "anchor AS neighbour")
    )
    members = materialize(
        asset_domains.groupBy("domain")
        .agg(
            expr("count_if(domain = anchor) AS assets"),
            F.max("threat_score").alias("threat"),
        )
        .join(components.withColumnRenamed("node", "domain"), "domain", "left")
        .withColumn("component", coalesce("component", "domain"))
    )
    campaigns = members.groupBy("component").agg(
        F.min("domain").alias("campaign"),
        count("*").alias("campaign_domains"),
        F.sum("assets").alias("campaign_assets"),
        F.max("threat").alias("campaign_max_threat"),
    )
    return skew_join(members, campaigns, ["component"]).select(
        "domain", *campaigns.columns[1:]
    )


def propagate_risk(
    assets: DataFrame, steps: int = 10, restart_prob: float = 0.15
) -> DataFrame:
    """Propagate risk from suspect domains to the domains that share assets with them.

    In each step, an asset's risk is the mean risk of its domains. A domain's risk is then a weighted
    average of its prior (1 if suspect, otherwise 0), with weight ``restart_prob``, and the mean risk
    of its assets. Assets with identical domain sets always have the same risk, so they are grouped
    into one weighted bundle. This collapses all of a domain's unshared assets into a single edge.
    The edges are partitioned once per join key, so each step shuffles only the risk scores.
    """
    bundle_id = unhex(sha2(to_json("domains"), 256))
    bundled_assets = normalize_domains(assets).select(
        "*", with_pushdown_barrier(bundle=bundle_id)
    )
    edges = materialize(
        explode_asset_domains(bundled_assets)
        .groupBy("domain", "bundle")
        .agg(
            count("*").alias("weight"),
            expr("bool_or(is_suspicious <=> true) AS is_flagged"),
        )
    )
    is_suspect = bool_or("is_flagged")
    prior = is_suspect.cast("double")
    mean_asset_risk = expr("sum(weight * risk) / sum(weight)")
    domain_risks = edges.groupBy("domain").agg(
        is_suspect.alias("is_suspect"), prior.alias("risk")
    )
    with repeated_join(edges, "domain") as join_on_domain, repeated_join(
        edges, "bundle"
    ) as join_on_bundle:
        for remaining_steps in reversed(range(steps)):
            bundle_risks = (
                join_on_domain(domain_risks)
                .groupBy("bundle")
                .agg(avg("risk").alias("risk"))
            )
            domain_risks = (
                join_on_bundle(bundle_risks)
                .groupBy("domain")
                .agg(
                    is_suspect.alias("is_suspect"),
                    (restart_prob * prior + (1 - restart_prob) * mean_asset_risk).alias(
                        "risk"
                    ),
                )
            )
            if remaining_steps % _STEPS_PER_CHECKPOINT == 0:
                domain_risks = materialize(domain_risks)
    return domain_risks
