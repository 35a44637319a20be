"""Suspect domain queries: signals, block decisions, exposed users and campaigns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from threatflow.operators import blocking, campaigns, exposure, signals
from threatflow.plans import blocking as jobs
from threatflow.plans import cycle
from threatflow.queries.common import (
    KEYWORD_SCORER,
    RUN_TS,
    Dataset,
    build_warehouse_with_signals,
)
from threatflow.sources.warehouse import Warehouse


def image_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, max threat score, ids and URLs of suspicious images per domain."""
    return signals.image_signals(Dataset(spark, folder).assets())


def script_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, max threat score, ids and refs of suspicious scripts per domain."""
    return signals.script_signals(Dataset(spark, folder).assets())


def suspect_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return domains that host a suspicious image or script, with their max threat score."""
    return Dataset(spark, folder).suspects()


def domain_signals_job(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Write and return the snapshot that combines the image, script and traffic signals."""
    return build_warehouse_with_signals(spark, folder, run_ts).signals.snapshot(run_ts)


def block_by_image_job(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Write and return block decisions, with severity, for domains hosting a suspicious image."""
    warehouse = build_warehouse_with_signals(spark, folder, run_ts)
    jobs.run_block_by_image(warehouse, run_ts)
    return warehouse.image_blocks.snapshot(run_ts)


def block_by_script_job(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Write and return block decisions, with severity, for domains hosting a suspicious script."""
    warehouse = build_warehouse_with_signals(spark, folder, run_ts)
    jobs.run_block_by_script(warehouse, run_ts)
    return warehouse.script_blocks.snapshot(run_ts)


def threat_cycle_job(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Run one end-to-end cycle on raw views and SMS messages, and return all of its decisions."""
    warehouse = Warehouse.scratch(spark)
    cycle.run_cycle(Dataset(spark, folder), warehouse, run_ts, KEYWORD_SCORER)
    return cycle.read_cycle_decisions(warehouse, run_ts)


def domain_blocklist(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Publish and return the blocklist, with one row per domain at its highest severity."""
    warehouse = Warehouse.scratch(spark)
    jobs.publish_blocklist(Dataset(spark, folder).signals(run_ts), warehouse)
    return warehouse.blocklist.read()


def block_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per suspect domain and suspicious asset, ranked by descending threat score."""
    return signals.rank_block_evidence(Dataset(spark, folder).assets())


def traffic_only_watchlist(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return unblocked domains with a traffic spike, along with their unassessed asset counts."""
    data = Dataset(spark, folder)
    return exposure.traffic_only_watchlist(
        data.views(), data.spikes(run_ts), data.assets()
    )


def exposed_users(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return users who viewed currently blocked domains, with the highest severity per user."""
    data = Dataset(spark, folder)
    return blocking.exposed_users(
        data.views(), blocking.domain_blocklist(data.signals(run_ts))
    )


def campaign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster suspect domains into campaigns based on shared suspicious assets."""
    return campaigns.campaign_clusters(Dataset(spark, folder).assets())


def domain_risk_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Score every known domain by propagating risk from suspect domains through shared assets."""
    return campaigns.propagate_risk(Dataset(spark, folder).assets())
