"""Traffic spike analysis: stricter detectors, incident grouping and threshold tuning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    row_number,
    struct,
)

from threatflow.config import DEFAULT_SETTINGS, AnomalyRule
from threatflow.functions.arrays import rows_of
from threatflow.functions.timegrid import (
    EPOCH,
    HOUR,
    timestamp_lit,
    start_of_day,
    period_index,
    require_slot_aligned,
    add_duration,
    in_time_range,
)
from threatflow.operators import traffic


def detect_corrected_anomalies(
    views: DataFrame, run_ts: datetime, rule: AnomalyRule = DEFAULT_SETTINGS.anomaly
) -> DataFrame:
    """Flag spikes against an aligned baseline that includes empty hours, keeping new domains."""
    profile = traffic.build_profile_for_runs(views, run_ts, rule=rule, dense=True)
    baselines = traffic.baseline_30d(profile, run_ts, rule=rule, aligned=True)
    last_hour_counts = traffic.last_hour_views(
        traffic.views_5min(views, run_ts - HOUR, run_ts), run_ts
    )
    return traffic.flag_spikes(
        last_hour_counts, baselines, rule, keep_new=True
    ).selectExpr(
        "domain",
        "last_hour_views",
        f"int(coalesce(windows, 0) DIV {traffic.WINDOWS_PER_DAY}) AS active_days",
        "avg_hourly_views_30d",
        "is_anomaly",
    )


def detect_visitor_anomalies(
    views: DataFrame, run_ts: datetime, rule: AnomalyRule = DEFAULT_SETTINGS.anomaly
) -> DataFrame:
    """Flag spikes in distinct visitors per hour, a metric that page reloads cannot inflate.

    Distinct counts are not additive across buckets, so this reads views instead of stored
    aggregates.
    """
    run_ts = require_slot_aligned(run_ts)
    window_offset = (run_ts - EPOCH) % HOUR
    in_baseline_range = in_time_range(
        "view_ts",
        traffic.baseline_start(run_ts, rule) + window_offset - HOUR,
        start_of_day(run_ts) + window_offset - HOUR,
    )
    hourly_visitors = (
        views.filter(
            in_baseline_range | in_time_range("view_ts", run_ts - HOUR, run_ts)
        )
        .filter("domain IS NOT NULL AND user_id IS NOT NULL")
        .groupBy(
            "domain",
            period_index(add_duration("view_ts", -window_offset), HOUR),
            (col("view_ts") >= timestamp_lit(run_ts - HOUR)).alias("is_last"),
        )
        .agg(count_distinct("user_id").alias("visitors"))
    )
    is_spike = traffic.is_spike(
        "last_hour_visitors", "avg_hourly_visitors_30d", rule.ratio, rule.min_views
    )
    return (
        hourly_visitors.groupBy("domain")
        .agg(
            expr("max(visitors) FILTER (WHERE is_last) AS last_hour_visitors"),
            expr("avg(visitors) FILTER (WHERE NOT is_last) AS avg_hourly_visitors_30d"),
        )
        .filter("last_hour_visitors IS NOT NULL")
        .withColumn("is_anomaly", coalesce(is_spike, lit(False)))
    )


def group_anomaly_episodes(anomalies: DataFrame) -> DataFrame:
    """Group each domain's consecutive flagged runs into episodes, each with its earliest peak."""
    # Gaps and islands: the slot index minus the row number is constant across consecutive runs.
    slot = period_index("run_ts")
    episode_id = slot - row_number().over(
        Window.partitionBy("domain").orderBy("run_ts")
    )
    return (
        anomalies.filter("is_anomaly")
        .withColumn("series", episode_id)
        .groupBy("domain", "series")
        .agg(
            F.min("run_ts").alias("first_run_ts"),
            F.max("run_ts").alias("last_run_ts"),
            count("*").alias("slots"),
            F.max("last_hour_views").alias("peak_views"),
            max_by("run_ts", struct("last_hour_views", -slot)).alias("peak_run_ts"),
        )
        .drop("series")
    )


def sweep_thresholds(
    anomalies: DataFrame,
    suspects: DataFrame,
    ratios: Sequence[int],
    min_view_counts: Sequence[int],
) -> DataFrame:
    """Count the rows, domains and suspect domains that each threshold combination would flag."""
    threshold_grid = rows_of(
        {"ratio": ratio, "min_views": min_views}
        for ratio in ratios
        for min_views in min_view_counts
    )
    metric_cols = ("last_hour_views", "avg_hourly_views_30d")
    flagged = (
        anomalies.filter(
            traffic.is_spike(*metric_cols, min(ratios), min(min_view_counts))
        )
        .select("domain", *metric_cols, threshold_grid)
        .filter(traffic.is_spike(*metric_cols, col("ratio"), col("min_views")))
        .groupBy("ratio", "min_views", "domain")
        .count()
        .join(
            suspects.select("domain", lit(True).alias("is_suspect")), "domain", "left"
        )
    )
    all_thresholds = anomalies.sparkSession.range(1, numPartitions=1).select(
        threshold_grid
    )
    return (
        flagged.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("ratio", "min_views")
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("flagged_rows"),
            count("domain").alias("flagged_domains"),
            count("is_suspect").alias("suspect_domains"),
        )
    )
