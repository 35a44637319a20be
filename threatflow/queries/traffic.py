"""Queries on page views: traffic aggregates, anomalies, late data and approximate rollups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from threatflow.config import AnomalyRule
from threatflow.functions.timegrid import DAY, HOUR, SLOT, timestamp_lit, start_of_day
from threatflow.operators import sketches, spikes, traffic, views
from threatflow.plans import traffic as jobs
from threatflow.plans.intake import validate_view_files
from threatflow.queries.common import RUN_TS, Dataset, week_start
from threatflow.session import run_concurrently
from threatflow.sources.inputs import VIEWS
from threatflow.sources.warehouse import Warehouse


def normalize_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each raw domain's standard and strict forms to show where a site's traffic splits."""
    return views.compare_domain_normalizations(Dataset(spark, folder).read(VIEWS))


def clean_views_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load or quarantine all raw views, and count the rows written per date and outcome."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_clean_views(Dataset(spark, folder), warehouse)
    return (
        warehouse.triaged_views.read()
        .groupBy("view_date", "outcome")
        .agg(
            count("*").alias("row_count"),
            count_if(col("html") != "").alias("with_html"),
        )
    )


def views_5min(spark: SparkSession, folder: str) -> DataFrame:
    """Count views and exact distinct users per domain and five-minute bucket over all history."""
    return Dataset(spark, folder).buckets()


def views_5min_job(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return the bucket table after a full load an hour ago, two incremental runs and a retry."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    loaded_at = run_ts - HOUR
    raw_views = validate_view_files(data, warehouse).covering(end=loaded_at)
    ingested_views = raw_views.filter(col("ingest_ts") <= timestamp_lit(loaded_at))
    jobs.store_buckets(ingested_views, warehouse, end=loaded_at)
    for slot in (run_ts - HOUR / 2, run_ts, run_ts):
        jobs.run_views_5min(data, warehouse, slot)
    return warehouse.buckets.read()


def rolling_hour_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bucket with its domain's view count for the rolling hour ending with it."""
    windows = traffic.rolling_hour_views(Dataset(spark, folder).buckets())
    return windows.select("domain", "bucket_ts", "views", "window_views")


def hourly_offset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and count the rolling-hour totals per date, domain and minute offset, for all dates."""
    return traffic.hourly_offset_profile(Dataset(spark, folder).buckets())


def hourly_offset_profile_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Build the profile including empty windows, so sparse domains' baselines are not inflated."""
    return traffic.hourly_offset_profile(Dataset(spark, folder).buckets(), dense=True)


def daily_profile_job(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return the profile table after a backfill of earlier days, yesterday's run and its retry."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    yesterday = start_of_day(run_ts) - DAY
    historical_profile = traffic.hourly_offset_profile(data.buckets(), end=yesterday)
    run_concurrently(
        spark,
        lambda: warehouse.profile.replace_window(historical_profile, end=yesterday),
        lambda: jobs.store_buckets(
            data.read(VIEWS), warehouse, yesterday - HOUR, run_ts
        ),
    )
    for _ in ("run", "retry"):
        jobs.run_daily_profile(warehouse, run_ts)
    return warehouse.profile.read()


def profile_late_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Write each day's profile as of midnight, apply late data and return the changed rows."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.profile.replace_window(traffic.profile_at_midnight(data.views()))
    return jobs.repair_profile(data, warehouse)


def last_hour_views(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Count each domain's views in the hour before each run of the past week."""
    buckets = traffic.views_5min(
        Dataset(spark, folder).views(), week_start(run_ts) - HOUR, run_ts
    )
    return traffic.last_hour_views(buckets, week_start(run_ts), run_ts)


def baseline_30d(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return the day's 30-day baselines, both as used by the anomaly job and window-aligned."""
    run_range = (start_of_day(run_ts), start_of_day(run_ts) + DAY - SLOT)
    profile = traffic.build_profile_for_runs(Dataset(spark, folder).views(), *run_range)
    join_keys = ["domain", "run_minute"]
    metrics = ["total_views_30d", "avg_hourly_views_30d"]
    standard = traffic.baseline_30d(profile, *run_range).select(*join_keys, *metrics)
    aligned = traffic.baseline_30d(profile, *run_range, aligned=True).select(
        *join_keys, *metrics
    )
    return standard.join(
        aligned.withColumnsRenamed({c: f"aligned_{c}" for c in metrics}),
        join_keys,
        "full",
    )


def traffic_anomaly(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Flag domains with anomalous traffic at ``run_ts``, computed directly from page views."""
    return Dataset(spark, folder).anomalies(run_ts)


def traffic_anomaly_job(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Write the buckets and profile, detect anomalies from them and return the run's rows."""
    warehouse = Warehouse.scratch(spark)
    jobs.run_traffic_anomaly(Dataset(spark, folder), warehouse, run_ts)
    return warehouse.anomalies.read(run_ts, run_ts + SLOT)


def traffic_backfill(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Backfill all runs of the past week in a single batch."""
    warehouse = Warehouse.scratch(spark)
    jobs.backfill_traffic(Dataset(spark, folder), warehouse, week_start(run_ts), run_ts)
    return warehouse.anomalies.read()


def traffic_catch_up(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Backfill the runs of the last eight days that never succeeded."""
    warehouse = Warehouse.scratch(spark)
    start_ts = start_of_day(run_ts) - 8 * DAY
    backfilled_runs = jobs.catch_up_traffic(
        Dataset(spark, folder), warehouse, start_ts, run_ts
    )
    return warehouse.anomalies.read().join(backfilled_runs, "run_ts")


def traffic_anomaly_corrected(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Detect anomalies using strict hostname normalization and aligned windows.

    Hours with no traffic count toward the baseline, and new domains are included.
    """
    return spikes.detect_corrected_anomalies(
        Dataset(spark, folder).views(strict=True), run_ts
    )


def visitor_anomaly(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Detect spikes in distinct visitors, to separate real surges from a few clients reloading."""
    return spikes.detect_visitor_anomalies(Dataset(spark, folder).views(), run_ts)


def anomaly_episodes(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Group the past week's consecutive anomalies into episodes with a start, end and peak."""
    return spikes.group_anomaly_episodes(
        Dataset(spark, folder).spikes(week_start(run_ts), run_ts)
    )


def anomaly_threshold_sweep(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Count the alerts that each pair of thresholds would have raised over the past week."""
    data = Dataset(spark, folder)
    ratios = (2, 3, 5, 10)
    min_view_counts = (25, 50, 100, 200)
    loosest_rule = AnomalyRule(min(ratios), min(min_view_counts))
    candidates = traffic.spikes_from_views(
        data.views(), week_start(run_ts), run_ts, loosest_rule
    )
    return spikes.sweep_thresholds(candidates, data.suspects(), ratios, min_view_counts)


def late_view_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Count dropped views and incomplete buckets per day for several allowed-lateness limits."""
    return views.late_view_loss(Dataset(spark, folder).views())


def approx_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct users per domain by hour, day and month from stored bucket sketches."""
    warehouse = Warehouse.scratch(spark)
    jobs.store_user_sketches(Dataset(spark, folder).read(VIEWS), warehouse)
    return sketches.roll_up_user_sketches(warehouse.user_sketches.read())


def approx_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily percentiles of page view ingestion delay."""
    return sketches.arrival_delay_percentiles(Dataset(spark, folder).read(VIEWS))


def approx_heavy_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter domains that account for at least 1% of each day's traffic."""
    return sketches.find_heavy_hitter_domains(Dataset(spark, folder).views())
