"""Queries for historical state and table maintenance: snapshots, SCD2, retention and quality."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threatflow.config import DEFAULT_SETTINGS, Retention
from threatflow.functions.timegrid import (
    DAY,
    HOUR,
    SLOT,
    every,
    timestamp_lit,
    start_of_day,
)
from threatflow.operators import history, quality, replay, signals, traffic
from threatflow.plans import audit, maintenance
from threatflow.queries.common import (
    DATED_DIMENSION_SETTINGS,
    RUN_TS,
    Dataset,
    daily_snapshot_times,
)
from threatflow.session import materialize, run_concurrently
from threatflow.sources.inputs import CYCLE_RUNS, DIM_IMAGES, DIM_SCRIPTS, VERDICTS
from threatflow.sources.warehouse import Warehouse


def signal_snapshots(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return a month of daily point-in-time snapshots of the suspicious domains."""
    return Dataset(spark, folder).snapshots(*daily_snapshot_times(run_ts))


def snapshot_as_of(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return the domain state served each hour of the last three days, allowing for failed runs."""
    data = Dataset(spark, folder)
    audit_times = every(HOUR, run_ts - 3 * DAY, run_ts)
    return replay.snapshot_as_of(
        data.read(VERDICTS), data.assets(), data.read(CYCLE_RUNS), audit_times
    )


def snapshot_as_known(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Like :func:`snapshot_as_of`, but use only the asset-domain mappings known at each slot."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    audit.record_placements(
        data, data.tallies(), warehouse, run_ts, DATED_DIMENSION_SETTINGS
    )
    return audit.replay_audits(data, warehouse, every(HOUR, run_ts - 3 * DAY, run_ts))


def evidence_ledger_job(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Write and return the intervals in which each asset justified blocking each of its domains."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    audit.run_evidence_ledger(
        data, data.tallies(), warehouse, run_ts, DATED_DIMENSION_SETTINGS
    )
    return warehouse.evidence_ledger.read()


def domain_history(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return the SCD2 table after a backfill through yesterday, today's merge and its retry."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    today = start_of_day(run_ts)
    daily_snapshots = materialize(data.snapshots(*daily_snapshot_times(run_ts)))
    warehouse.domain_history.upsert(
        history.domain_history(daily_snapshots, last=today - DAY)
    )
    snapshot = daily_snapshots.filter(col("snapshot_ts") == timestamp_lit(today))
    for _ in ("run", "retry"):
        maintenance.merge_history(snapshot, warehouse.domain_history, today)
    return warehouse.domain_history.read()


def domain_trends(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Track changes in each domain's suspicious asset count across snapshots and flag new highs."""
    return history.domain_trends(signal_snapshots(spark, folder, run_ts))


def blocklist_changes(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return blocklist additions and removals over a week of five-minute snapshots."""
    data = Dataset(spark, folder)
    return replay.blocklist_changes(
        data.read(VERDICTS), data.assets(), run_ts - 7 * DAY, run_ts
    )


def verdict_flips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the verdicts that reversed an asset's status, with the number of affected domains."""
    data = Dataset(spark, folder)
    return replay.verdict_flips(data.read(VERDICTS), data.assets())


def replace_snapshot(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return a snapshot table after a nine-day backfill, a retry, an empty overwrite and expiry.

    The backfill includes the snapshots on both sides of the retention cutoff.
    """
    data = Dataset(spark, folder)
    table = Warehouse.scratch(spark).state_snapshots
    cutoff = DEFAULT_SETTINGS.retention.snapshot_cutoff(run_ts)
    backfill_times = [*every(DAY, run_ts - 9 * DAY, run_ts - DAY), cutoff - SLOT]
    snapshots = materialize(data.snapshots(*backfill_times, run_ts))
    table.replace_snapshot(snapshots, *backfill_times)
    for _ in ("run", "retry"):
        table.replace_snapshot(snapshots, run_ts)
    table.replace_snapshot(snapshots.filter("false"), run_ts - 3 * DAY)
    table.expire(cutoff)
    return table.read()


def apply_retention(
    spark: SparkSession,
    folder: str,
    run_ts: datetime = RUN_TS,
    retention: Retention = DEFAULT_SETTINGS.retention,
) -> DataFrame:
    """Fully load three tables, apply each table's retention period and report the rows removed."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    buckets = data.buckets()
    snapshot_times = daily_snapshot_times(run_ts)
    profile = traffic.hourly_offset_profile(buckets, end=start_of_day(run_ts))
    listings = replay.historical_listings(
        data.read(VERDICTS), data.assets(), snapshot_times
    )
    run_concurrently(
        spark,
        lambda: warehouse.buckets.replace_window(buckets),
        lambda: warehouse.profile.replace_window(profile),
        lambda: warehouse.signals.replace_snapshot(
            signals.historical_signals(listings), *snapshot_times
        ),
    )
    return maintenance.apply_retention(
        {
            warehouse.buckets: retention.bucket_cutoff(run_ts),
            warehouse.profile: retention.profile_cutoff(run_ts),
            warehouse.signals: retention.snapshot_cutoff(run_ts),
        }
    )


def input_quality(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Check that the raw tables have the required columns and contain data for the run's window."""
    return maintenance.check_inputs(Dataset(spark, folder), run_ts)


def input_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each raw input file is readable, has the required columns and is not empty."""
    return maintenance.check_input_files(Dataset(spark, folder))


def output_quality(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Report duplicate keys, nulls and rule violations in both dimensions and the anomalies."""
    data = Dataset(spark, folder)
    checks = [
        (data.read(DIM_IMAGES), quality.dimension_expectations(DIM_IMAGES)),
        (data.read(DIM_SCRIPTS), quality.dimension_expectations(DIM_SCRIPTS)),
        (data.anomalies(run_ts), quality.anomaly_expectations()),
    ]
    return reduce(
        DataFrame.unionByName,
        (quality.check_output_quality(*check) for check in checks),
    )
