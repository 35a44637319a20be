"""The end-to-end five-minute cycle, from raw views and messages to the three blocking outputs."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from threatflow.config import DEFAULT_SETTINGS, Settings
from threatflow.functions.timegrid import EPOCH, require_slot_aligned
from threatflow.operators.dimensions import Scorer
from threatflow.plans import assessment, assets, blocking, traffic
from threatflow.plans.intake import FeedValidation, validate_message_files
from threatflow.session import run_concurrently
from threatflow.sources.inputs import DIM_IMAGES, DIM_SCRIPTS, Inputs
from threatflow.sources.landing import read_validated_table
from threatflow.sources.tables import remembered_partitions
from threatflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@remembered_partitions()
def run_cycle(
    inputs: Inputs,
    warehouse: Warehouse,
    run_ts: datetime,
    scorer: Scorer,
    settings: Settings = DEFAULT_SETTINGS,
    with_messages: bool = True,
) -> None:
    """Refresh traffic and dimensions, then the signals, then the domain and message blocks.

    Each stage validates its output, overwrites only its own run and applies its retention policy.
    To resume after an interruption, rerun with the same ``run_ts``; until then, readers see the
    previous snapshots. Invalid files and per-asset scoring failures do not delay the blocks.
    """
    run_ts = require_slot_aligned(run_ts)
    if not warehouse.holds("dim_assets_rows_versions"):
        for table in (DIM_IMAGES, DIM_SCRIPTS):
            read_validated_table(inputs, table)
    view_validation, sms_validation = run_concurrently(
        warehouse.spark,
        lambda: FeedValidation(inputs, warehouse, run_ts),
        lambda: with_messages and validate_message_files(inputs, warehouse, run_ts),
    )
    deliveries = view_validation.record()

    log.info("cycle %s: refreshing traffic and dimensions", run_ts)
    sms, *_ = run_concurrently(
        warehouse.spark,
        lambda: sms_validation
        and sms_validation.record().covering(run_ts - settings.sms_lookback, run_ts),
        lambda: traffic.refresh_traffic(deliveries, run_ts, settings),
        lambda: assets.assess_new_pages(deliveries, run_ts, scorer, settings),
    )
    log.info("cycle %s: uniting the signals", run_ts)
    blocking.run_domain_signals(
        assets.read_suspicious_listings(warehouse), warehouse, run_ts, settings
    )
    log.info("cycle %s: deciding the blocks", run_ts)
    blocking_jobs = [blocking.run_block_by_image, blocking.run_block_by_script]
    if with_messages:
        blocking_jobs.append(partial(blocking.run_sms_blocking, sms))
    run_concurrently(
        warehouse.spark,
        *(partial(job, warehouse, run_ts, settings) for job in blocking_jobs),
    )


@remembered_partitions()
def run_priority_assessment(
    inputs: Inputs,
    warehouse: Warehouse,
    run_ts: datetime,
    scorer: Scorer,
    settings: Settings = DEFAULT_SETTINGS,
) -> bool:
    """Score the head of the stored queue, publish signals, and return whether a backlog remains."""
    assets.open_dimensions(inputs, warehouse, run_ts, settings)
    has_backlog = assessment.work_off_queue(inputs, warehouse, run_ts, scorer, settings)
    # Don't publish behind the latest snapshot: newer verdicts in the dimensions would leak into it.
    if (warehouse.signals.latest() or EPOCH) <= require_slot_aligned(run_ts):
        suspicious_listings = assets.read_suspicious_listings(warehouse)
        blocking.run_domain_signals(suspicious_listings, warehouse, run_ts, settings)
    return has_backlog


def read_cycle_decisions(warehouse: Warehouse, run_ts: datetime) -> DataFrame:
    """Union one cycle's stored domain and message decisions into a single DataFrame."""
    domain_exprs = ["domain AS subject", "true AS should_block", "signal_count"]
    sms_exprs = [
        "string(sms_id) AS subject",
        "should_block",
        "max_signal_count AS signal_count",
    ]
    channels = {
        "image": (warehouse.image_blocks, domain_exprs),
        "script": (warehouse.script_blocks, domain_exprs),
        "sms": (warehouse.sms_blocks, sms_exprs),
    }
    decisions = (
        table.snapshot(run_ts).selectExpr(
            "snapshot_ts", f"'{name}' AS channel", *exprs, "severity"
        )
        for name, (table, exprs) in channels.items()
    )
    return reduce(DataFrame.unionByName, decisions)
