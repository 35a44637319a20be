"""Process the assessment queue with a scoring model that has limited capacity and may fail.

An asset is dequeued only after its verdict is written to the dimension table. Every attempt is
first logged to ``assessment_attempts``, so an interrupted or repeated run does not attempt the
same asset twice.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, min_by, struct

from threatflow.config import DEFAULT_SETTINGS, Settings
from threatflow.functions.timegrid import SLOT, require_slot_aligned
from threatflow.operators import dimensions, lookalikes
from threatflow.operators.dimensions import ASSET_KEY, Scorer
from threatflow.operators.skew import with_global_row_number
from threatflow.session import create_local_df, materialize, run_concurrently
from threatflow.sources import schemas
from threatflow.sources.inputs import BRANDS, Inputs
from threatflow.sources.warehouse import Warehouse


def read_assessment_queue(warehouse: Warehouse) -> DataFrame:
    """Read the images and scripts that are pending assessment."""
    return dimensions.union_queues(
        warehouse.image_queue.read(), warehouse.script_queue.read()
    )


def with_backlog_tallies(tallies: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Union ``tallies`` with tallies derived from the queue backlog and materialize the result."""
    if _has_backlog(warehouse):
        backlog = dimensions.queue_to_tallies(read_assessment_queue(warehouse))
        tallies = tallies.unionByName(backlog, allowMissingColumns=True)
    return materialize(tallies)


def work_off_queue(
    inputs: Inputs,
    warehouse: Warehouse,
    run_ts: datetime,
    scorer: Scorer,
    settings: Settings = DEFAULT_SETTINGS,
    is_just_staged: bool = False,
) -> bool:
    """Score each queued asset once, upsert the verdicts, and return whether any remain queued.

    ``scoring_capacity`` limits the attempts per run, prioritizing assets on lookalike domains and
    then the oldest. A failed attempt counts toward the limit, and its asset stays queued at the
    same rank. Unless ``is_just_staged`` is set, assets that were assessed since being queued are
    dequeued without scoring.
    """
    run_ts = require_slot_aligned(run_ts)
    if not _has_backlog(warehouse):
        return False
    asset_table = warehouse.assets.rows
    pending = dimensions.with_inline_flag(read_assessment_queue(warehouse))
    if not is_just_staged:
        pending = materialize(
            asset_table.beside_stored(pending).filter("stored IS NULL").drop("stored")
        )
    prior_attempts = _read_attempts(warehouse, run_ts, "queued")
    attempt_count = prior_attempts.count()
    to_score = (
        pending.join(prior_attempts, ASSET_KEY, "left_anti")
        if attempt_count
        else pending
    )
    if settings.scoring_capacity is not None:
        remaining_capacity = settings.scoring_capacity - attempt_count
        candidates = _get_queue_ranks(pending, inputs, warehouse).join(
            to_score, ASSET_KEY, "left_semi"
        )
        top_ranked = with_global_row_number(candidates, ["queue_rank"], "place").filter(
            col("place") <= remaining_capacity
        )
        selected_ranks = top_ranked.select(*ASSET_KEY, "on_lookalike", "queue_rank")
        to_score = materialize(to_score.join(selected_ranks, ASSET_KEY))

    verdicts = score_and_log_attempts(
        to_score, "queued", warehouse, run_ts, scorer, settings
    )
    with_verdicts = materialize(pending.join(verdicts, ASSET_KEY, "left"))
    remaining = with_verdicts.filter("assessed_ts IS NULL")
    upsert_assessed = partial(
        asset_table.upsert, with_verdicts.filter("assessed_ts IS NOT NULL")
    )
    _, is_drained = run_concurrently(
        warehouse.spark, upsert_assessed, remaining.isEmpty
    )
    image_queue = warehouse.image_queue
    script_queue = warehouse.script_queue
    ranked_queue = warehouse.ranked_queue
    if is_drained:
        run_concurrently(
            warehouse.spark, image_queue.clear, script_queue.clear, ranked_queue.clear
        )
    else:
        run_concurrently(
            warehouse.spark,
            lambda: image_queue.replace(dimensions.image_queue(remaining)),
            lambda: script_queue.replace(dimensions.script_queue(remaining)),
            lambda: ranked_queue.replace(
                ranked_queue.read().join(remaining, ASSET_KEY, "left_semi")
            ),
        )
    return not is_drained


def score_and_log_attempts(
    assets: DataFrame,
    reason: str,
    warehouse: Warehouse,
    run_ts: datetime,
    scorer: Scorer,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score the assets, log each attempt, and return all of this run's verdicts for ``reason``."""
    attempts = dimensions.try_scorer(assets, scorer, run_ts, settings.suspicious_score)
    if "queue_rank" in assets.columns:
        attempts = attempts.join(
            assets.select(*ASSET_KEY, "on_lookalike", "queue_rank"), ASSET_KEY
        )
    empty_attempts = create_local_df(
        warehouse.spark, schemas.to_ddl(schemas.ATTEMPTS), []
    )
    attempts = empty_attempts.unionByName(
        attempts.withColumn("reason", lit(reason)), allowMissingColumns=True
    )
    warehouse.attempts.append(attempts)
    verdicts = _read_attempts(warehouse, run_ts, reason).filter("failure IS NULL")
    return verdicts.select(*ASSET_KEY, *dimensions.VERDICT_COLUMNS)


def filter_unattempted_assets(
    assets: DataFrame, reason: str, warehouse: Warehouse, run_ts: datetime
) -> DataFrame:
    """Exclude the assets already attempted by a previous execution of this run."""
    return assets.join(
        _read_attempts(warehouse, run_ts, reason), ASSET_KEY, "left_anti"
    )


def build_queue_history(warehouse: Warehouse) -> DataFrame:
    """Return the initial rank, attempt count and verdict of each asset attempted from the queue."""
    attempt_stats = (
        warehouse.attempts.read()
        .filter("reason = 'queued'")
        .groupBy(*ASSET_KEY)
        .agg(
            min_by(struct("on_lookalike", "queue_rank"), "assessed_ts").alias("place"),
            count("*").cast("int").alias("attempts"),
        )
    )
    history = attempt_stats.join(warehouse.assets.rows.read(), ASSET_KEY, "left")
    return history.select(
        *ASSET_KEY, "place.*", *dimensions.VERDICT_COLUMNS, "attempts"
    )


def _has_backlog(warehouse: Warehouse) -> bool:
    return not (warehouse.image_queue.is_new() and warehouse.script_queue.is_new())


def _read_attempts(warehouse: Warehouse, run_ts: datetime, reason: str) -> DataFrame:
    return warehouse.attempts.read(run_ts, run_ts + SLOT).filter(
        col("reason") == reason
    )


def _get_queue_ranks(
    pending: DataFrame, inputs: Inputs, warehouse: Warehouse
) -> DataFrame:
    """Return the stored queue ranks, recomputing them if staging has invalidated them."""
    if warehouse.ranked_queue.is_new():
        tallies = dimensions.queue_to_tallies(pending)
        lookalike_domains = lookalikes.lookalike_domains(tallies, inputs.read(BRANDS))
        warehouse.ranked_queue.replace(
            lookalikes.rank_assets(tallies, lookalike_domains)
        )
    return warehouse.ranked_queue.read()
