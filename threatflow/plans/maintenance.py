"""Table maintenance jobs: input checks, retention and the long-term history tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit

from threatflow.config import DEFAULT_SETTINGS, Settings
from threatflow.functions.timegrid import timestamp_lit, start_of_day
from threatflow.operators import blocking, history, quality
from threatflow.session import materialize, run_concurrently
from threatflow.sources import schemas
from threatflow.sources.daily import DailyTable
from threatflow.sources.inputs import SMS, VIEWS, InputError, Inputs
from threatflow.sources.keyed import KeyedTable
from threatflow.sources.landing import LandingTable
from threatflow.sources.tables import SnapshotTable
from threatflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ExpirableTable = DailyTable | KeyedTable | SnapshotTable


def check_inputs(
    inputs: Inputs, run_ts: datetime, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report whether the raw tables have the expected columns and rows for the ``run_ts`` run."""
    windows = {
        VIEWS: ("view_ts", settings.lateness),
        SMS: ("received_ts", settings.sms_lookback),
    }
    reports = (
        quality.check_input_quality(
            inputs.read_as_stored(name),
            name,
            schemas.INPUTS[name],
            ts_col,
            run_ts - lookback,
            run_ts,
        )
        for name, (ts_col, lookback) in windows.items()
    )
    return reduce(DataFrame.unionByName, reports)


def check_input_files(inputs: Inputs) -> DataFrame:
    """Report whether each file of the raw tables is readable, complete and non-empty."""

    def build_report(table: str) -> DataFrame:
        landing = LandingTable(inputs, table)
        return landing.inspect(landing.all_files()).select(
            lit(table).alias("table_name"),
            "source_file",
            "outcome",
            "cause",
            "row_count",
        )

    views, sms = run_concurrently(
        inputs.spark, partial(build_report, VIEWS), partial(build_report, SMS)
    )
    return views.union(sms)


def get_retention_cutoffs(
    warehouse: Warehouse, run_ts: datetime, settings: Settings = DEFAULT_SETTINGS
) -> dict[ExpirableTable, datetime]:
    """Map each expirable table to the oldest row time that it may retain at ``run_ts``."""
    retention = settings.retention
    snapshot_tables = (
        warehouse.signals,
        warehouse.image_blocks,
        warehouse.script_blocks,
        warehouse.sms_blocks,
        warehouse.state_snapshots,
        warehouse.live_sms,
    )
    log_tables = (
        warehouse.extracted_assets,
        warehouse.downloads,
        warehouse.live_counts,
        warehouse.live_mentions,
        warehouse.live_visits,
        warehouse.lure_visits,
    )
    policies = (
        ((warehouse.buckets, warehouse.user_sketches), retention.bucket_cutoff),
        ((warehouse.profile,), retention.profile_cutoff),
        ((warehouse.anomalies, warehouse.traffic_runs), retention.anomaly_cutoff),
        (log_tables, retention.sighting_cutoff),
        (snapshot_tables, retention.snapshot_cutoff),
    )
    return {
        table: get_cutoff(run_ts) for tables, get_cutoff in policies for table in tables
    }


def apply_retention(cutoffs: Mapping[ExpirableTable, datetime]) -> DataFrame:
    """Expire each table's rows before its cutoff, and report the removed and retained counts."""
    spark = next(iter(cutoffs)).spark
    reports = run_concurrently(
        spark, *(partial(_expire_table, *entry) for entry in cutoffs.items())
    )
    return reduce(DataFrame.unionByName, reports)


def _expire_table(table: ExpirableTable, cutoff: datetime) -> DataFrame:
    rows_before = table.read().count()
    table.expire(cutoff)
    return table.read().agg(
        lit(table.name.split(".")[-1]).alias("table_name"),
        timestamp_lit(cutoff).alias("cutoff_ts"),
        (rows_before - count("*")).alias("rows_removed"),
        count("*").alias("rows_kept"),
        F.min(table.row_time()).alias("oldest_kept_ts"),
    )


def record_history(warehouse: Warehouse, run_ts: datetime) -> None:
    """Merge the cycle's decisions as of the start of the run's day into both history tables."""
    day = start_of_day(run_ts)
    tables = (warehouse.signals, warehouse.image_blocks, warehouse.script_blocks)
    latest_runs = [table.latest(day) for table in tables]
    if None in latest_runs:
        raise InputError(f"no decisions are stored at or before {day.isoformat()}")
    decisions = blocking.build_domain_states(
        *(table.snapshot_as_of(min(latest_runs)) for table in tables)
    )
    states = materialize(decisions)
    run_concurrently(
        warehouse.spark,
        lambda: merge_history(states, warehouse.decision_history, day),
        lambda: merge_history(states, warehouse.domain_history, day),
    )


def merge_history(
    snapshot: DataFrame, table: KeyedTable, snapshot_ts: datetime
) -> None:
    """Merge a daily snapshot into an SCD Type 2 table, closing old versions and opening new ones.

    The latest day can be merged again, including with corrected rows. Earlier days are final.
    """
    stored = table.read()
    if not stored.filter(
        greatest("valid_from", "valid_to") > timestamp_lit(snapshot_ts)
    ).isEmpty():
        log.warning(
            "the history goes beyond %s already and is left as it is", snapshot_ts
        )
        return
    tracked_cols = [
        name
        for name in table.columns
        if name not in ("domain", *schemas.VALIDITY_COLUMNS)
    ]
    changes = materialize(
        history.history_changes(stored, snapshot, snapshot_ts, tracked_cols)
    )
    table.upsert(
        changes.filter("NOT is_withdrawn"), deleted=changes.filter("is_withdrawn")
    )
