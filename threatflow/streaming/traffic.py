"""Build the traffic layers from a stream of views ordered by ``ingest_ts``.

The batch job re-reads each view on every run until its lateness limit passes, whereas the stream
reads it once. Whether a view counts depends only on its own timestamps, never on batch boundaries;
the watermark only evicts state that no later view can change.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence, struct
from pyspark.sql.streaming import StreamingQuery

from threatflow.config import DEFAULT_SETTINGS, AnomalyRule, Settings
from threatflow.functions.timegrid import (
    DAY,
    HOUR,
    SLOT,
    SLOTS_PER_HOUR,
    floor_time,
    start_of_day,
    next_slot_index,
    period_start,
    require_slot_aligned,
    add_duration,
    get_time_bounds,
    in_time_range,
)
from threatflow.operators import quality, traffic
from threatflow.operators.skew import lookup_join
from threatflow.operators.views import arrived_in_time, clean_views
from threatflow.plans.traffic import store_runs
from threatflow.session import materialize
from threatflow.sources.warehouse import Warehouse
from threatflow.streaming.feeds import ValidatedFeed, StreamSource
from threatflow.streaming.runtime import build_watermark_guard, start_stream

_BaselineProvider = Callable[[datetime, datetime], DataFrame]


def stream_views_5min(
    raw_views: StreamSource,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Update the stored five-minute buckets, accepting views up to the lateness limit.

    Distinct users are counted by deduplicating views per user and bucket. This keeps one small
    state row per user, spread across partitions, instead of one large set per popular domain.

    A validated feed needs no streaming state: affected buckets are recomputed from the valid files
    covering their hours. A repaired file therefore counts however late it arrives, and replacing a
    file retracts its previous views. Each batch scans several hours of views, so use a trigger
    interval on the order of minutes.
    """
    if isinstance(raw_views, ValidatedFeed):
        recount = partial(_recount_buckets, raw_views, warehouse, settings)
        return start_stream(
            "views_5min", [raw_views.announcements()], recount, warehouse, every
        )
    key_columns = ["domain", "bucket_ts"]
    on_time_views = (
        clean_views(raw_views.filter(arrived_in_time(settings.lateness)))
        .select("domain", floor_time("view_ts").alias("bucket_ts"), "user_id")
        .withWatermark("bucket_ts", "0 seconds")
    )
    all_views = on_time_views.select(*key_columns, lit(True).alias("is_view"))
    distinct_users = on_time_views.dropDuplicates()
    watermark_guard = build_watermark_guard(
        raw_views, add_duration("ingest_ts", -settings.lateness), "bucket_ts"
    )
    buckets = (
        all_views.unionByName(distinct_users, allowMissingColumns=True)
        .unionByName(watermark_guard, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(count("is_view").alias("views"), count("user_id").alias("unique_users"))
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updated_buckets = materialize(batch_df)
        warehouse.buckets.replace_keys(
            updated_buckets, updated_buckets.select(*key_columns)
        )

    return start_stream(
        "views_5min", [buckets], process_batch, warehouse, every, output_mode="update"
    )


def _recount_buckets(
    feed: ValidatedFeed,
    warehouse: Warehouse,
    settings: Settings,
    announced: DataFrame,
    number: int,
) -> None:
    """Recompute the buckets affected by the announced files or by the versions they replace."""
    key_columns = ["domain", "bucket_ts"]
    checks = feed.take(announced, "views_5min", number)

    def bucket_views(raw_views: DataFrame) -> DataFrame:
        # A struct join key makes the join null-safe, so null domains match too.
        bucket = struct("domain", floor_time("view_ts").alias("bucket_ts")).alias(
            "bucket"
        )
        on_time = clean_views(raw_views.filter(arrived_in_time(settings.lateness)))
        return on_time.select("domain", "view_ts", "user_id", bucket)

    first_slot = col("hour") * SLOTS_PER_HOUR
    corrected_slots = materialize(
        feed.corrected_hours(checks)
        .select(
            explode(sequence(first_slot, first_slot + SLOTS_PER_HOUR - 1)).alias("slot")
        )
        .select(period_start(col("slot")).alias("bucket_ts"))
    )
    stale_buckets = warehouse.buckets.read_around(corrected_slots).join(
        corrected_slots, "bucket_ts", "left_semi"
    )
    incoming_keys = bucket_views(feed.rows_of(checks)).select("bucket.*")
    affected_keys = materialize(
        incoming_keys.union(stale_buckets.select(*key_columns)).distinct()
    )

    join_keys = affected_keys.select(struct(*key_columns).alias("bucket"))
    candidate_views = bucket_views(feed.rows_around(affected_keys, "bucket_ts"))
    buckets = materialize(
        traffic.views_5min(
            lookup_join(candidate_views, join_keys, ["bucket"], "left_semi")
        )
    )
    warehouse.buckets.replace_keys(buckets, affected_keys)


def stream_traffic_anomaly(
    raw_views: StreamSource,
    warehouse: Warehouse,
    first: datetime | None = None,
    last: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Write each anomaly run from ``first`` to ``last`` once, using views ingested by its slot.

    Each batch writes its view counts per bucket and arrival slot to a table. A slot closes when a
    later view arrives, and its anomalies are then flagged from those counts and the stored profile.
    The final slots of a finished feed have no later view to close them, so call :func:`close_slots`
    once the feed is drained. With a validated feed, each file is counted once, when it first passes
    validation.
    """
    get_baselines = _make_cached_baseline_provider(warehouse, settings.anomaly)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = materialize(
            clean_views(batch_df)
            .groupBy(
                "domain",
                floor_time("view_ts").alias("bucket_ts"),
                next_slot_index("ingest_ts").alias("arrival_slot"),
            )
            .agg(count("*").alias("views"))
            .withColumn("known_ts", period_start(col("arrival_slot")))
        )
        arrived_within_hour = col("known_ts") <= add_duration("bucket_ts", HOUR)
        relevant_counts = counts.filter(
            arrived_within_hour
            & in_time_range("bucket_ts", first and first - HOUR, last)
        )
        warehouse.live_counts.replace_delivery(relevant_counts, batch_id)
        if arrival_bounds := get_time_bounds(counts, "known_ts"):
            last_closed = arrival_bounds[1] - SLOT
            _flag_anomalies_until(
                warehouse,
                first,
                min(last_closed, last or last_closed),
                get_baselines,
                settings.anomaly,
            )

    views = raw_views.transform(lambda df: df.select("domain", "view_ts", "ingest_ts"))
    return start_stream(
        "traffic_anomaly", [views], process_batch, warehouse, every, corrections=False
    )


def close_slots(
    warehouse: Warehouse,
    first: datetime | None,
    last: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Close the stream's open slots up to ``last``. All views due by then must have been read."""
    get_baselines = _make_cached_baseline_provider(warehouse, settings.anomaly)
    _flag_anomalies_until(
        warehouse, first, require_slot_aligned(last), get_baselines, settings.anomaly
    )


def _flag_anomalies_until(
    warehouse: Warehouse,
    first: datetime | None,
    last: datetime,
    get_baselines: _BaselineProvider,
    rule: AnomalyRule,
) -> None:
    """Write the runs after the latest completed one, then drop counts that no later run needs."""
    if last_completed := warehouse.traffic_runs.latest_before(last + SLOT):
        first = max(last_completed + SLOT, first or last_completed)
    elif first is None and (
        bucket_bounds := get_time_bounds(warehouse.live_counts.read(), "bucket_ts")
    ):
        first = bucket_bounds[0] + SLOT
    if first is None or first > last:
        return
    last_hour_views = (
        warehouse.live_counts.read(first - HOUR, last)
        .withColumn("slot", traffic.explode_run_slots("bucket_ts"))
        .withColumn("run_ts", period_start(col("slot")))
        .filter(
            expr("arrival_slot <= slot") & in_time_range("run_ts", first, last + SLOT)
        )
        .groupBy("run_ts", "domain")
        .agg(F.sum("views").alias("last_hour_views"))
    )
    flagged = traffic.flag_spikes(last_hour_views, get_baselines(first, last), rule)
    store_runs(
        quality.enforce_expectations(flagged, quality.anomaly_expectations(rule)),
        warehouse,
        first,
        last,
    )
    warehouse.live_counts.drop_before(last + SLOT - HOUR)


def _make_cached_baseline_provider(
    warehouse: Warehouse, rule: AnomalyRule
) -> _BaselineProvider:
    """Return a baseline lookup for a range of runs, cached until the dates or the profile change."""

    @lru_cache(maxsize=1)
    def compute_daily_baselines(
        first: datetime, last: datetime, _profile_fingerprint: int
    ) -> DataFrame:
        baselines = traffic.baseline_30d(
            warehouse.profile.read(), first, last + DAY - SLOT, rule
        )
        return materialize(baselines)

    def get_baselines(first: datetime, last: datetime) -> DataFrame:
        history_range = (traffic.baseline_start(first, rule), start_of_day(last))
        return compute_daily_baselines(
            start_of_day(first),
            start_of_day(last),
            warehouse.profile.fingerprint(*history_range),
        )

    return get_baselines
