"""Traffic aggregation layers: five-minute buckets, daily profiles, baselines and spike flags.

Only :func:`views_5min` reads views, and it partially aggregates them before the shuffle. Every
downstream layer has at most one row per domain and five-minute bucket, so a popular domain causes
no more skew than any other domain with all-day traffic. Each operator takes a time range, so a
month of history is processed in one query plan instead of a loop over runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from threatflow.config import DEFAULT_SETTINGS, AnomalyRule
from threatflow.functions.timegrid import (
    DAY,
    HOUR,
    MINUTE_OFFSETS,
    SLOT,
    SLOT_MINUTES,
    SLOTS_PER_HOUR,
    floor_time,
    start_of_day,
    period_index,
    period_start,
    require_slot_aligned,
    add_duration,
    to_slot_index,
    utc_date,
    utc_midnight,
    utc_minute,
    in_time_range,
)
from threatflow.operators.skew import lookup_join
from threatflow.session import materialize
from threatflow.sources import schemas

PROFILE_KEY = ["view_date", "domain", "minute_offset"]
WINDOWS_PER_DAY = DAY // HOUR


def views_5min(
    views: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Count views and exact distinct users per domain and non-empty bucket in ``[start, end)``."""
    return (
        views.filter(col("view_ts").isNotNull() & in_time_range("view_ts", start, end))
        .groupBy("domain", floor_time("view_ts").alias("bucket_ts"))
        .agg(count("*").alias("views"), count_distinct("user_id").alias("unique_users"))
        .withColumn("view_date", utc_date("bucket_ts"))
        .select(*schemas.BUCKETS)
    )


def rolling_hour_views(
    buckets: DataFrame, by: Sequence[str] = ("domain",)
) -> DataFrame:
    """Add ``window_views``, the rolling sum of views over a bucket and the preceding 55 minutes.

    Empty buckets have no row, so the window uses a range frame instead of a row frame.
    """
    hour_window = (
        Window.partitionBy(*by)
        .orderBy(period_index("bucket_ts"))
        .rangeBetween(1 - SLOTS_PER_HOUR, Window.currentRow)
    )
    return buckets.withColumn("window_views", F.sum("views").over(hour_window))


def hourly_offset_profile(
    buckets: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    dense: bool = False,
) -> DataFrame:
    """Compute the sum and count of rolling-hour totals per date, domain and minute offset.

    Unlike averages, sums and counts can be re-aggregated over any date range. ``start`` and ``end``
    must be midnights, and ``buckets`` must include the hour before ``start``. By default a window
    counts only if its last bucket has views, which inflates the baseline of a sparse domain.
    ``dense`` counts all 24 windows of each date on which the domain was viewed.
    """
    buckets = buckets.filter(in_time_range("bucket_ts", start and start - HOUR, end))
    profile = (
        _dense_profile(buckets)
        if dense
        else _aggregate_windows(rolling_hour_views(buckets))
    )
    return (
        profile
        if start is None
        else profile.filter(col("view_date") >= start_of_day(start).date())
    )


def _aggregate_windows(windows: DataFrame) -> DataFrame:
    return (
        windows.withColumn("minute_offset", utc_minute("bucket_ts"))
        .groupBy(*PROFILE_KEY)
        .agg(F.sum("window_views").alias("sum_views"), count("*").alias("cnt_windows"))
    )


def _dense_profile(buckets: DataFrame) -> DataFrame:
    """Compute the dense profile without generating a row for each empty bucket.

    A date's 24 windows at a given offset cover 24 hours without overlap. Their sum is the date's
    views, minus those after its last window, plus those after the previous date's last window.
    """
    in_last_hour = utc_date(add_duration("bucket_ts", HOUR)) > col("view_date")
    carryover_sums = [
        expr(f"sum(if(late_minute > {offset}, views, 0))") for offset in MINUTE_OFFSETS
    ]
    daily_totals = (
        buckets.withColumn("late_minute", when(in_last_hour, utc_minute("bucket_ts")))
        .groupBy("domain", "view_date")
        .agg(F.sum("views").alias("views"), array(*carryover_sums).alias("spill"))
    )
    date_window = Window.partitionBy("domain").orderBy("view_date")
    has_previous_day = lag("view_date").over(date_window) == date_sub("view_date", 1)
    return (
        daily_totals.withColumn(
            "inflow", when(has_previous_day, lag("spill").over(date_window))
        )
        .select("*", posexplode("spill").alias("position", "outflow"))
        .selectExpr(
            "view_date",
            "domain",
            f"position * {SLOT_MINUTES} AS minute_offset",
            "views - outflow + coalesce(inflow[position], 0) AS sum_views",
            f"{WINDOWS_PER_DAY}L AS cnt_windows",
        )
    )


def profile_at_midnight(views: DataFrame) -> DataFrame:
    """Compute each date's point-in-time profile, using only views ingested by the end of that day."""
    # A view in a date's last hour also counts toward the first windows of the next date.
    dates = array_distinct(
        array(utc_date("view_ts"), utc_date(add_duration("view_ts", HOUR)))
    )
    buckets = (
        views.select(
            "domain", "view_ts", "ingest_ts", explode(dates).alias("view_date")
        )
        .filter(col("ingest_ts") <= utc_midnight(date_add("view_date", 1)))
        .groupBy("view_date", "domain", floor_time("view_ts").alias("bucket_ts"))
        .agg(count("*").alias("views"))
    )
    windows = rolling_hour_views(buckets, by=("view_date", "domain"))
    return _aggregate_windows(windows.filter(utc_date("bucket_ts") == col("view_date")))


def diff_profiles(stored_profile: DataFrame, final_profile: DataFrame) -> DataFrame:
    """Return the rows that differ between two profile versions, treating missing rows as zeros."""
    old_profile = stored_profile.selectExpr(
        *PROFILE_KEY, "sum_views AS old_sum_views", "cnt_windows AS old_cnt_windows"
    )
    metric_cols = ["old_sum_views", "old_cnt_windows", "sum_views", "cnt_windows"]
    return (
        old_profile.unionByName(final_profile, allowMissingColumns=True)
        .groupBy(*PROFILE_KEY)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in metric_cols))
        .filter("old_sum_views != sum_views OR old_cnt_windows != cnt_windows")
    )


def explode_run_slots(ts_col: str) -> Column:
    """Explode a timestamp into the slot indexes of the twelve runs whose last hour contains it."""
    slot = period_index(ts_col)
    return explode(sequence(slot + 1, slot + SLOTS_PER_HOUR))


def last_hour_views(
    buckets: DataFrame, first: datetime, last: datetime | None = None
) -> DataFrame:
    """Sum views per domain over the hour before each run from ``first`` to ``last``."""
    first, last = require_slot_aligned(first), require_slot_aligned(last or first)
    return (
        buckets.filter(in_time_range("bucket_ts", first - HOUR, last))
        .withColumn("slot", explode_run_slots("bucket_ts"))
        .filter(col("slot").between(to_slot_index(first), to_slot_index(last)))
        .groupBy(period_start(col("slot")).alias("run_ts"), "domain")
        .agg(F.sum("views").alias("last_hour_views"))
    )


def baseline_start(
    run_ts: datetime, rule: AnomalyRule = DEFAULT_SETTINGS.anomaly
) -> datetime:
    """Return the midnight at which a run's baseline period starts."""
    return start_of_day(run_ts) - rule.baseline_days * DAY


def baseline_30d(
    profile: DataFrame,
    first: datetime,
    last: datetime | None = None,
    rule: AnomalyRule = DEFAULT_SETTINGS.anomaly,
    aligned: bool = False,
) -> DataFrame:
    """Compute baselines per domain, ``run_date`` and ``run_minute`` for runs ``first`` to ``last``.

    A profile offset is the start minute of a window's last bucket, so windows whose offset equals
    the run's minute end five minutes later in the hour than the run's own window. ``aligned``
    selects the windows that end on the same minute instead.
    """
    first, last = require_slot_aligned(first), require_slot_aligned(last or first)
    lag_minutes = SLOT_MINUTES if aligned else 0
    num_offsets = min((last - first) // SLOT + 1, SLOTS_PER_HOUR)
    offsets = [
        (first.minute + i * SLOT_MINUTES - lag_minutes) % 60 for i in range(num_offsets)
    ]
    run_dates = sequence(
        greatest(date_add("view_date", 1), lit(first.date())),
        least(date_add("view_date", rule.baseline_days), lit(last.date())),
    )
    return (
        profile.filter(col("domain").isNotNull() & col("minute_offset").isin(offsets))
        .filter(
            col("view_date").between(
                baseline_start(first, rule).date(), last.date() - DAY
            )
        )
        .withColumn("run_date", explode(run_dates))
        .groupBy(
            "domain",
            "run_date",
            expr(f"(minute_offset + {lag_minutes}) % 60 AS run_minute"),
        )
        .agg(
            F.sum("sum_views").alias("total_views_30d"),
            F.sum("cnt_windows").alias("windows"),
        )
        .withColumn("avg_hourly_views_30d", try_divide("total_views_30d", "windows"))
    )


def is_spike(
    current_col: str, baseline_col: str, ratio: Column | float, min_count: Column | int
) -> Column:
    """Check that ``current_col`` reaches both ``min_count`` and ``ratio`` times ``baseline_col``."""
    return (col(current_col) >= min_count) & (
        col(current_col) >= col(baseline_col) * ratio
    )


def flag_spikes(
    last_hour_counts: DataFrame,
    baselines: DataFrame,
    rule: AnomalyRule = DEFAULT_SETTINGS.anomaly,
    keep_new: bool = False,
) -> DataFrame:
    """Flag spikes by comparing each run's last-hour views with the baseline.

    Domains without a baseline are dropped unless ``keep_new`` is set, in which case they are
    checked against ``rule.min_views`` only.
    """
    runs = last_hour_counts.filter("domain IS NOT NULL").withColumns(
        {"run_date": utc_date("run_ts"), "run_minute": utc_minute("run_ts")}
    )
    joined = runs.join(
        baselines, ["domain", "run_date", "run_minute"], "left" if keep_new else "inner"
    )
    is_anomaly = when(
        col("windows").isNull(), col("last_hour_views") >= rule.min_views
    ).otherwise(
        is_spike("last_hour_views", "avg_hourly_views_30d", rule.ratio, rule.min_views)
    )
    return joined.withColumns(
        {
            "is_anomaly": is_anomaly,
            "pct_of_30d": try_divide("last_hour_views", "total_views_30d"),
        }
    )


def traffic_anomaly(
    buckets: DataFrame,
    profile: DataFrame,
    first: datetime,
    last: datetime | None = None,
    rule: AnomalyRule = DEFAULT_SETTINGS.anomaly,
    aligned: bool = False,
    keep_new: bool = False,
) -> DataFrame:
    """Compute anomaly rows for the run at ``first``, or for all runs from ``first`` to ``last``."""
    baselines = baseline_30d(profile, first, last, rule, aligned)
    flagged = flag_spikes(
        last_hour_views(buckets, first, last), baselines, rule, keep_new
    )
    return flagged.select(*schemas.ANOMALIES)


def build_profile_for_runs(
    views: DataFrame,
    first: datetime,
    last: datetime | None = None,
    rule: AnomalyRule = DEFAULT_SETTINGS.anomaly,
    dense: bool = False,
) -> DataFrame:
    """Build the daily profiles needed by the runs from ``first`` to ``last`` directly from views."""
    start = baseline_start(first, rule)
    end = start_of_day(last or first)
    return hourly_offset_profile(
        views_5min(views, start - HOUR, end), start, end, dense
    )


def anomalies_from_views(
    views: DataFrame,
    first: datetime,
    last: datetime | None = None,
    rule: AnomalyRule = DEFAULT_SETTINGS.anomaly,
) -> DataFrame:
    """Compute :func:`traffic_anomaly` without stored aggregates, e.g. for ad hoc analysis."""
    recent_buckets = views_5min(views, first - HOUR, last or first)
    return traffic_anomaly(
        recent_buckets,
        build_profile_for_runs(views, first, last, rule),
        first,
        last,
        rule,
    )


def spikes_from_views(
    views: DataFrame,
    first: datetime,
    last: datetime | None = None,
    rule: AnomalyRule = DEFAULT_SETTINGS.anomaly,
) -> DataFrame:
    """Return only the flagged rows of :func:`anomalies_from_views`.

    Few domains reach ``rule.min_views``, so filtering to them first avoids shuffling the history
    of all other domains.
    """
    last_hour_counts = last_hour_views(
        views_5min(views, first - HOUR, last or first), first, last
    )
    candidates = materialize(
        last_hour_counts.filter(col("last_hour_views") >= rule.min_views)
    )
    history = lookup_join(
        views.select("domain", "view_ts", "user_id"),
        candidates.select("domain").distinct(),
        ["domain"],
    )
    baselines = baseline_30d(
        build_profile_for_runs(history, first, last, rule), first, last, rule
    )
    return (
        flag_spikes(candidates, baselines, rule)
        .filter("is_anomaly")
        .select(*schemas.ANOMALIES)
    )
