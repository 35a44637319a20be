"""Jobs that maintain the traffic layers: buckets, the daily profile and the anomaly runs.

Every job is idempotent: it takes its logical run time as an argument and overwrites exactly the
range that time covers, so a retry, a delayed run and a backfill all write the same rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit

from threatflow.config import DEFAULT_SETTINGS, Settings
from threatflow.functions.timegrid import (
    DAY,
    EPOCH,
    HOUR,
    SLOT,
    every,
    timestamp_lit,
    merge_time_ranges,
    start_of_day,
    require_slot_aligned,
    to_slot_index,
    slots_between,
    get_time_bounds,
)
from threatflow.operators import quality, sketches, traffic
from threatflow.operators.views import clean_views, classify_raw_views
from threatflow.plans.intake import (
    ValidatedFiles,
    validate_view_files,
    clear_repair_marker,
    get_repair_start,
)
from threatflow.session import materialize
from threatflow.sources.inputs import CYCLE_RUNS, VIEWS, Inputs
from threatflow.sources.tables import Table, remembered_partitions
from threatflow.sources.warehouse import Warehouse

# Only days older than this can skip recomputation. A shorter span is not stored as whole dates.
_RECENT_PERIOD = 5 * DAY
# These markers record that, between two slots, the layers include all files up to a given run.
_COUNTED_FROM_KEY = "counted_from_slot"
_COUNTED_UNTIL_KEY = "counted_until_slot"
_COUNTED_RUN_KEY = "counted_run"


def load_clean_views(
    inputs: Inputs,
    warehouse: Warehouse,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Load the views whose partition date is in ``[start, end)``, quarantining invalid rows."""
    raw_views = _validate_all_view_files(
        inputs, warehouse, warehouse.triaged_views
    ).covering()
    if not inputs.is_partitioned_by(VIEWS, "view_date"):
        raw_views = raw_views.hint("rebalance", "view_date")
    warehouse.triaged_views.replace_window(
        classify_raw_views(raw_views), start, end, come_by_date=True
    )


def _validate_all_view_files(
    inputs: Inputs, warehouse: Warehouse, target: Table
) -> ValidatedFiles:
    """Validate every folder. To avoid data loss, allow an empty feed only if ``target`` is new."""
    return validate_view_files(
        inputs, warehouse, tolerated=("empty",) if target.is_new() else ()
    )


def store_buckets(
    raw_views: DataFrame,
    warehouse: Warehouse,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Recompute the buckets in ``[start, end)``."""
    buckets = traffic.views_5min(clean_views(raw_views), start, end)
    warehouse.buckets.replace_window(buckets, start, end)


def store_user_sketches(
    raw_views: DataFrame,
    warehouse: Warehouse,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Rebuild the mergeable user sketches for the buckets in ``[start, end)``."""
    sketches_df = sketches.user_sketches(clean_views(raw_views), start, end)
    warehouse.user_sketches.replace_window(sketches_df, start, end)


def store_profile(warehouse: Warehouse, start: datetime, end: datetime) -> None:
    """Rebuild the profile for the whole days in ``[start, end)`` from the stored buckets."""
    profile = traffic.hourly_offset_profile(
        warehouse.buckets.read(start - HOUR, end), start, end
    )
    warehouse.profile.replace_window(profile, start, end)
    warehouse.profile.mark_written([day.date() for day in every(DAY, start, end - DAY)])


def _prune_partitions_before(raw_views: DataFrame, start: datetime) -> DataFrame:
    """Prune the source's date partitions. A view's partition date is never before its own date."""
    return raw_views.filter(col("view_date") >= start.date())


def run_views_5min(
    inputs: Inputs,
    warehouse: Warehouse,
    run_ts: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Recompute the trailing buckets from the views ingested by ``run_ts``."""
    run_ts = require_slot_aligned(run_ts)
    start = require_slot_aligned(run_ts - settings.lateness)
    raw_views = validate_view_files(inputs, warehouse, run_ts).covering(start, run_ts)
    ingested_views = raw_views.filter(col("ingest_ts") <= timestamp_lit(run_ts))
    warehouse.marks.clear(_COUNTED_RUN_KEY)
    store_buckets(
        _prune_partitions_before(ingested_views, start), warehouse, start, run_ts
    )
    warehouse.buckets.expire(settings.retention.bucket_cutoff(run_ts))


def run_daily_profile(
    warehouse: Warehouse, run_ts: datetime, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Store the profile for the day before ``run_ts``, and expire old days."""
    warehouse.marks.clear(_COUNTED_RUN_KEY)
    store_profile(warehouse, start_of_day(run_ts) - DAY, start_of_day(run_ts))
    warehouse.profile.expire(settings.retention.profile_cutoff(run_ts))


@remembered_partitions()
def run_traffic_anomaly(
    inputs: Inputs,
    warehouse: Warehouse,
    run_ts: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Validate the new view files, and run :func:`refresh_traffic` on the valid files."""
    refresh_traffic(
        validate_view_files(inputs, warehouse, require_slot_aligned(run_ts)),
        run_ts,
        settings,
    )


def refresh_traffic(
    view_files: ValidatedFiles, run_ts: datetime, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Update the buckets and the profile up to ``run_ts``, and flag that run's spikes from them.

    The first run builds the history that its baseline needs. Later runs are incremental: they
    recompute from the lateness limit of the last completed run, which also fills the gap after an
    outage, or from that of a file repaired since. A completed day's profile is rebuilt whenever its
    buckets are. If the allowed lateness spans weeks, old days before the first change are skipped.
    """
    warehouse = view_files.warehouse
    run_ts = require_slot_aligned(run_ts)
    repair_start = get_repair_start(warehouse)
    first_day = traffic.baseline_start(run_ts, settings.anomaly)
    recount_start = max(
        first_day - HOUR, _get_recount_start(warehouse, run_ts, repair_start, settings)
    )
    last_run = (
        view_files.last_run(recount_start)
        if settings.lateness > _RECENT_PERIOD
        else None
    )
    if last_run and first_day.date() in warehouse.profile.partitions():
        first_day = max(
            first_day, _get_unchanged_until(view_files, recount_start, run_ts)
        )
    start = max(first_day - HOUR, recount_start)
    raw_views = view_files.covering(start, run_ts)
    if settings.prune_by_view_date:
        watermark = run_ts - settings.lateness
        # Only a first run, or one after an outage, also counts views before the trailing window.
        older = raw_views.filter(
            lit(start < watermark) & (col("view_ts") < timestamp_lit(watermark))
        )
        recent = _prune_partitions_before(raw_views, watermark).filter(
            col("view_ts") >= timestamp_lit(watermark)
        )
        raw_views = recent.union(older)
    store_buckets(raw_views, warehouse, start, run_ts)
    if start < start_of_day(run_ts):
        store_profile(
            warehouse, max(start_of_day(start), first_day), start_of_day(run_ts)
        )
    if last_run:
        _record_counted_range(warehouse, recount_start, run_ts, last_run)
    store_runs(
        _compute_run_anomalies(warehouse, run_ts, run_ts, settings),
        warehouse,
        run_ts,
        run_ts,
    )
    if repair_start and warehouse.traffic_runs.latest_before() == run_ts:
        clear_repair_marker(warehouse)

    # Whole date partitions expire without a rewrite, so keep the one containing the cutoff for now.
    retention = settings.retention
    warehouse.buckets.expire(start_of_day(retention.bucket_cutoff(run_ts)))
    warehouse.profile.expire(retention.profile_cutoff(run_ts))
    warehouse.anomalies.expire(retention.anomaly_cutoff(run_ts))
    warehouse.traffic_runs.expire(retention.anomaly_cutoff(run_ts))


def _get_unchanged_until(
    view_files: ValidatedFiles, start: datetime, run_ts: datetime
) -> datetime:
    """Return a day boundary up to which recomputing from ``start`` would change no rows."""
    marks = view_files.warehouse.marks
    from_slot, until_slot, run_no = map(
        marks.get, (_COUNTED_FROM_KEY, _COUNTED_UNTIL_KEY, _COUNTED_RUN_KEY)
    )
    if (
        run_no is None
        or from_slot > to_slot_index(start)
        or until_slot > to_slot_index(run_ts)
    ):
        return EPOCH
    first_change_ts = view_files.first_change(run_no, start) or run_ts
    return start_of_day(
        min(first_change_ts, EPOCH + until_slot * SLOT, run_ts - _RECENT_PERIOD)
    )


def _record_counted_range(
    warehouse: Warehouse, start: datetime, end: datetime, run_no: int
) -> None:
    # The range is only valid with its run marker, so a crash between these writes skips no days.
    warehouse.marks.clear(_COUNTED_RUN_KEY)
    warehouse.marks.set(_COUNTED_FROM_KEY, to_slot_index(start))
    warehouse.marks.set(_COUNTED_UNTIL_KEY, to_slot_index(end))
    warehouse.marks.set(_COUNTED_RUN_KEY, run_no)


def _get_finalized_until(
    warehouse: Warehouse, before: datetime | None, settings: Settings
) -> datetime:
    """Return the time up to which completed runs have finalized the buckets."""
    previous_ts = warehouse.traffic_runs.latest_before(before)
    return (
        require_slot_aligned(previous_ts + SLOT - max(settings.lateness, HOUR))
        if previous_ts
        else EPOCH
    )


def _get_recount_start(
    warehouse: Warehouse,
    run_ts: datetime,
    repair_start: datetime | None,
    settings: Settings,
) -> datetime:
    """Return the end of the finalized buckets, or ``EPOCH`` if a profile would need expired ones.

    The buckets may have expired when a very old slot is rerun.
    """
    finalized_until = _get_finalized_until(warehouse, run_ts, settings)
    if repair_start:
        finalized_until = min(
            finalized_until, require_slot_aligned(repair_start - settings.lateness)
        )
    if finalized_until >= start_of_day(run_ts):
        return finalized_until
    has_older_buckets = any(
        day < finalized_until.date() for day in warehouse.buckets.partitions()
    )
    return finalized_until if has_older_buckets else EPOCH


def backfill_traffic(
    inputs: Inputs,
    warehouse: Warehouse,
    first_ts: datetime,
    last_ts: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Recompute all runs in ``[first_ts, last_ts]`` and their layers in one scan of the views."""
    first_ts = require_slot_aligned(first_ts)
    last_ts = require_slot_aligned(last_ts)
    if last_ts < first_ts:
        raise ValueError("the last slot lies before the first")
    _rebuild_layers(inputs, warehouse, first_ts, last_ts, settings)
    store_runs(
        _compute_run_anomalies(warehouse, first_ts, last_ts, settings),
        warehouse,
        first_ts,
        last_ts,
    )


def find_pending_slots(
    inputs: Inputs, warehouse: Warehouse, first_ts: datetime, last_ts: datetime
) -> DataFrame:
    """Return the slots that no logged cycle or warehouse run has completed, with attempt counts."""
    attempts = (
        inputs.read(CYCLE_RUNS)
        .groupBy(col("slot_ts").alias("run_ts"))
        .agg(
            count("*").alias("attempts"),
            expr("bool_or(status = 'success') AS succeeded"),
        )
    )
    return (
        slots_between(warehouse.spark, first_ts, last_ts)
        .join(
            warehouse.traffic_runs.read(first_ts, last_ts + SLOT), "run_ts", "left_anti"
        )
        .join(attempts, "run_ts", "left")
        .filter("succeeded IS NOT true")
        .selectExpr("run_ts", "coalesce(attempts, 0) AS earlier_attempts")
    )


def catch_up_traffic(
    inputs: Inputs,
    warehouse: Warehouse,
    first_ts: datetime,
    last_ts: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute only the slots that :func:`find_pending_slots` reports, and return those slots."""
    pending = materialize(
        find_pending_slots(
            inputs,
            warehouse,
            require_slot_aligned(first_ts),
            require_slot_aligned(last_ts),
        )
    )
    if bounds := get_time_bounds(pending, "run_ts"):
        first_ts, last_ts = bounds
        _build_missing_layers(inputs, warehouse, first_ts, last_ts, settings)
        slots = pending.select("run_ts")
        warehouse.anomalies.replace_keys(
            _compute_run_anomalies(warehouse, first_ts, last_ts, settings, slots), slots
        )
        warehouse.traffic_runs.replace_keys(slots, slots)
    return pending


def repair_profile(
    inputs: Inputs,
    warehouse: Warehouse,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Merge late views into the profile for the whole days in ``[start, end)``; return the diff.

    Only date partitions with a changed row are rewritten.
    """
    time_range = (start and start - HOUR, end)
    raw_views = _validate_all_view_files(inputs, warehouse, warehouse.profile).covering(
        *time_range
    )
    buckets = traffic.views_5min(clean_views(raw_views), *time_range)
    recomputed = materialize(traffic.hourly_offset_profile(buckets, start, end))
    stored = warehouse.profile.read(start, end)
    corrections = materialize(traffic.diff_profiles(stored, recomputed))
    changed_dates = corrections.select("view_date").distinct()
    warehouse.profile.replace_keys(
        recomputed.join(changed_dates, "view_date", "left_semi"), changed_dates
    )
    return corrections


def store_runs(
    anomalies: DataFrame, warehouse: Warehouse, first_ts: datetime, last_ts: datetime
) -> None:
    """Overwrite the runs in ``[first_ts, last_ts]``, then mark all as completed, even if empty."""
    warehouse.anomalies.replace_window(anomalies, first_ts, last_ts + SLOT)
    completed_slots = slots_between(warehouse.spark, first_ts, last_ts)
    warehouse.traffic_runs.replace_window(completed_slots, first_ts, last_ts + SLOT)


def read_latest_traffic_run(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Read only the last completed run at or before ``as_of``, so stale spikes are excluded."""
    run_ts = warehouse.traffic_runs.latest_before(require_slot_aligned(as_of) + SLOT)
    if run_ts is None:
        return warehouse.anomalies.read(as_of, as_of)
    return warehouse.anomalies.read(run_ts, run_ts + SLOT)


def _rebuild_layers(
    inputs: Inputs,
    warehouse: Warehouse,
    first_ts: datetime,
    last_ts: datetime,
    settings: Settings,
) -> None:
    history_start = traffic.baseline_start(first_ts, settings.anomaly)
    view_files = _validate_all_view_files(inputs, warehouse, warehouse.buckets)
    time_range = (history_start - HOUR, last_ts)
    store_buckets(view_files.covering(*time_range), warehouse, *time_range)
    store_profile(warehouse, history_start, start_of_day(last_ts))


def _build_missing_layers(
    inputs: Inputs,
    warehouse: Warehouse,
    first_ts: datetime,
    last_ts: datetime,
    settings: Settings,
) -> None:
    """Build only the missing or unfinalized buckets and profile dates that the given runs need."""
    history_start = traffic.baseline_start(first_ts, settings.anomaly)
    finalized_until = _get_finalized_until(warehouse, None, settings)
    profile_dates = warehouse.profile.partitions()
    # Skip the oldest partition, which may be partially expired.
    bucket_dates = warehouse.buckets.partitions()[1:]
    profile_ranges = merge_time_ranges(
        (day, day + DAY)
        for day in every(DAY, history_start, start_of_day(last_ts) - DAY)
        if day.date() not in profile_dates or day + DAY > finalized_until
    )
    bucket_ranges = [
        *((start - HOUR, end) for start, end in profile_ranges),
        *(
            (day, min(day + DAY, finalized_until))
            for day in every(DAY, start_of_day(first_ts - HOUR), start_of_day(last_ts))
            if day.date() not in bucket_dates
        ),
        (max(finalized_until, history_start - HOUR), last_ts),
    ]
    view_files = _validate_all_view_files(inputs, warehouse, warehouse.buckets)
    for start, end in merge_time_ranges(bucket_ranges):
        store_buckets(view_files.covering(start, end), warehouse, start, end)
    for start, end in profile_ranges:
        store_profile(warehouse, start, end)


def _compute_run_anomalies(
    warehouse: Warehouse,
    first_ts: datetime,
    last_ts: datetime,
    settings: Settings,
    slots: DataFrame | None = None,
) -> DataFrame:
    """Compute validated anomalies from the stored layers for a range of runs, or just ``slots``."""
    rule = settings.anomaly
    buckets = warehouse.buckets.read(first_ts - HOUR, last_ts)
    profile = warehouse.profile.read(
        traffic.baseline_start(first_ts, rule), start_of_day(last_ts)
    )
    last_hour_views = traffic.last_hour_views(buckets, first_ts, last_ts)
    if slots is not None:
        # Safe to broadcast: at most one row per five-minute slot, regardless of data volume.
        last_hour_views = last_hour_views.join(broadcast(slots), "run_ts", "left_semi")
    baselines = traffic.baseline_30d(profile, first_ts, last_ts, rule)
    anomalies = traffic.flag_spikes(last_hour_views, baselines, rule)
    return quality.enforce_expectations(anomalies, quality.anomaly_expectations(rule))
