"""Bounded-size sketches for metrics that need every user or domain to compute exactly."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from threatflow.functions.arrays import rows_of
from threatflow.functions.timegrid import (
    DAY,
    HOUR,
    floor_time,
    seconds_between,
    utc_date,
    utc_midnight,
    in_time_range,
)
from threatflow.operators.dimensions import aggregate_per_asset

# 2^13 registers: at most 8 KB per sketch, with a standard error of about 1.2%. At low cardinality
# the sketch uses a sparse representation and is practically exact.
HLL_LG_CONFIG_K = 13
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of non-null values, hashed first because it would skip ``''``."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), HLL_LG_CONFIG_K
    )


def user_sketches(
    views: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Aggregate views by domain and five-minute bucket, with a mergeable distinct-user sketch."""
    return (
        views.filter(col("view_ts").isNotNull() & in_time_range("view_ts", start, end))
        .groupBy("domain", floor_time("view_ts").alias("bucket_ts"))
        .agg(count("*").alias("views"), distinct_sketch("user_id").alias("user_sketch"))
    )


def roll_up_user_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up views and approximate distinct users per domain by UTC hour, day and month."""
    periods = {
        "hour": floor_time("bucket_ts", HOUR),
        "day": floor_time("bucket_ts", DAY),
        "month": utc_midnight(trunc(utc_date("bucket_ts"), "month")),
    }
    grains = rows_of(
        {"grain": grain, "period_ts": start} for grain, start in periods.items()
    )
    return (
        sketches.select("*", grains)
        .groupBy("domain", "grain", "period_ts")
        .agg(
            F.sum("views").alias("views"),
            hll_sketch_estimate(hll_union_agg("user_sketch")).alias("approx_users"),
        )
    )


def estimate_asset_reach(sightings: DataFrame) -> DataFrame:
    """Return each asset's sighting count and approximate distinct domain and user counts."""
    return aggregate_per_asset(
        sightings,
        count("*").alias("sightings"),
        hll_sketch_estimate(distinct_sketch("domain")).alias("approx_domains"),
        hll_sketch_estimate(distinct_sketch("user_id")).alias("approx_users"),
    )


def arrival_delay_percentiles(views: DataFrame) -> DataFrame:
    """Return approximate percentiles of view ingestion delay, in seconds, per ingest date."""
    delay = seconds_between("view_ts", "ingest_ts")
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        delay, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        views.filter("view_ts IS NOT NULL")
        .groupBy(utc_date("ingest_ts").alias("ingest_date"))
        .agg(
            count("*").alias("views"),
            *(
                quantiles[index].alias(f"p{p}_delay")
                for index, p in enumerate(percentiles)
            ),
            F.max(delay).alias("max_delay"),
        )
    )


def find_heavy_hitter_domains(views: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every domain with at least ``share`` of a day's views, and none below ``share / 2``.

    Each task shuffles one frequent-items sketch per date instead of its long tail of domains. With
    k counters, the error is below 3/k of the views, here a tenth of ``share``, so a threshold
    midway between the two bounds satisfies both guarantees.
    """
    max_items_tracked = math.ceil(30 / share)
    top_k = math.ceil(2 / share)
    return (
        views.filter("domain IS NOT NULL AND view_ts IS NOT NULL")
        .groupBy(utc_date("view_ts").alias("view_date"))
        .agg(
            count("*").alias("day_views"),
            expr(f"approx_top_k(domain, {top_k}, {max_items_tracked}) AS top"),
        )
        .select("view_date", inline("top").alias("domain", "approx_views"), "day_views")
        .filter(col("approx_views") >= 0.75 * share * col("day_views"))
    )
