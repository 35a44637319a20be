"""Jobs that write the signals snapshot and the blocking decisions derived from it.

One new verdict can affect many domains, so each run does a full recompute and writes a new
snapshot. Readers use the latest complete snapshot, so they fall back to the previous one when a run
fails.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from threatflow.config import DEFAULT_SETTINGS, Settings
from threatflow.functions.timegrid import (
    start_of_day,
    require_slot_aligned,
    slots_between,
)
from threatflow.operators import blocking, quality
from threatflow.operators.signals import domain_signals
from threatflow.operators.sms import sms_blocking
from threatflow.plans.traffic import read_latest_traffic_run
from threatflow.sources.inputs import InputError
from threatflow.sources.tables import SnapshotTable
from threatflow.sources.warehouse import Warehouse


def run_domain_signals(
    assets: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Write the signals for every suspect domain, using the latest completed traffic run.

    The run is then appended to the run log, which triggers the streams that consume the signals.
    """
    signals = domain_signals(assets, read_latest_traffic_run(warehouse, run_ts), run_ts)
    validated = quality.enforce_expectations(signals, quality.SIGNAL_EXPECTATIONS)
    _publish_snapshot(validated, warehouse.signals, run_ts, settings)
    warehouse.signal_runs.append(slots_between(warehouse.spark, run_ts, run_ts))
    warehouse.signal_runs.expire(
        start_of_day(settings.retention.snapshot_cutoff(run_ts))
    )


def run_block_by_image(
    warehouse: Warehouse, run_ts: datetime, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Write blocking decisions, with severity, for domains that host a suspicious image."""
    blocks = blocking.block_by_image(
        read_latest_signals(warehouse, run_ts), run_ts, settings.severity
    )
    expectations = quality.domain_block_expectations("agg_domain_blocking_by_image")
    validated = quality.enforce_expectations(blocks, expectations, is_scan=True)
    _publish_snapshot(validated, warehouse.image_blocks, run_ts, settings)


def run_block_by_script(
    warehouse: Warehouse, run_ts: datetime, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Write blocking decisions, with severity, for domains that host a suspicious script."""
    blocks = blocking.block_by_script(
        read_latest_signals(warehouse, run_ts), run_ts, settings.severity
    )
    expectations = quality.domain_block_expectations("agg_domain_blocking_by_script")
    validated = quality.enforce_expectations(blocks, expectations, is_scan=True)
    _publish_snapshot(validated, warehouse.script_blocks, run_ts, settings)


def run_sms_blocking(
    sms: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Write a blocking decision for each recent SMS message that contains a domain."""
    decisions = sms_blocking(
        sms, read_latest_signals(warehouse, run_ts), run_ts, settings
    )
    validated = quality.enforce_expectations(decisions, quality.SMS_BLOCK_EXPECTATIONS)
    _publish_snapshot(validated, warehouse.sms_blocks, run_ts, settings)


def publish_blocklist(
    signals: DataFrame, warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Overwrite the consolidated domain blocklist that downstream consumers read."""
    warehouse.blocklist.replace(blocking.domain_blocklist(signals, settings.severity))


def read_latest_signals(warehouse: Warehouse, run_ts: datetime) -> DataFrame:
    """Read the latest signals snapshot at or before ``run_ts``.

    Raises ``InputError`` if there is none, since continuing would remove every block.
    """
    snapshot_ts = warehouse.signals.latest(run_ts)
    if snapshot_ts is None:
        raise InputError(f"no signals are stored at or before {run_ts.isoformat()}")
    return warehouse.signals.snapshot(snapshot_ts)


def _publish_snapshot(
    df: DataFrame, table: SnapshotTable, run_ts: datetime, settings: Settings
) -> None:
    table.replace_snapshot(df, require_slot_aligned(run_ts))
    table.expire(settings.retention.snapshot_cutoff(run_ts))
