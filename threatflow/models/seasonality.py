"""Expected views per hour of the week for high-traffic domains, a finer baseline than a flat mean.

A domain with few views has too little data to estimate its own seasonality, so shares are smoothed
in two stages. Its hour-of-day and day-of-week shares are shrunk toward the global profile of all
high-traffic domains, and its hour-of-week share is shrunk toward the product of those two.
Shrinkage decreases as the domain's view count grows.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lit,
    pmod,
    posexplode,
    sort_array,
)

from threatflow.functions.timegrid import (
    DAY,
    EPOCH,
    HOUR,
    period_index,
    period_start,
    in_time_range,
)
from threatflow.session import materialize

WEEK = 7 * DAY
HOURS_PER_DAY = DAY // HOUR
HOURS_PER_WEEK = WEEK // HOUR
# Prior strengths: the views a domain needs to outweigh the global profile and its smoothed profile.
_GLOBAL_PROFILE_PRIOR_VIEWS = 1_000
_SMOOTH_PROFILE_PRIOR_VIEWS = 20_000


def hourly_views(views: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count views per domain and epoch ``hour`` in ``[start, end)``, omitting empty hours."""
    return (
        views.filter(col("domain").isNotNull() & in_time_range("view_ts", start, end))
        .groupBy("domain", period_index("view_ts", HOUR).alias("hour"))
        .agg(F.count("*").alias("views"))
    )


def fit_weekly_profile(
    views: DataFrame, end: datetime, weeks: int = 4, min_views: int = 100
) -> DataFrame:
    """Fit ``expected_views`` per high-traffic domain and ``week_hour`` on the weeks before ``end``."""
    week_hour_views = materialize(
        _remove_bursts(hourly_views(views, end - weeks * WEEK, end), min_views)
    )
    global_counts = np.ones(HOURS_PER_WEEK)
    for week_hour, count in week_hour_views.groupBy("week_hour").sum("views").collect():
        global_counts[week_hour] += count

    domain_window = Window.partitionBy("domain")
    total_views = F.sum("views").over(domain_window)

    def compute_marginal_share(period: Column) -> Column:
        views_with_prior = col("views") + _GLOBAL_PROFILE_PRIOR_VIEWS * col(
            "common_share"
        )
        period_views = F.sum(views_with_prior).over(
            Window.partitionBy("domain", period)
        )
        return period_views / (total_views + _GLOBAL_PROFILE_PRIOR_VIEWS)

    week_hour = col("week_hour")
    smooth_share = compute_marginal_share(
        week_hour % HOURS_PER_DAY
    ) * compute_marginal_share(floor(week_hour / HOURS_PER_DAY))
    share = (col("views") + _SMOOTH_PROFILE_PRIOR_VIEWS * smooth_share) / (
        total_views + _SMOOTH_PROFILE_PRIOR_VIEWS
    )
    return (
        week_hour_views.groupBy("domain")
        .agg(expr("map_from_entries(collect_list(struct(week_hour, views))) AS seen"))
        .select(
            "*",
            posexplode(lit(global_counts / global_counts.sum())).alias(
                "week_hour", "common_share"
            ),
        )
        .selectExpr(
            "domain",
            "week_hour",
            "common_share",
            "coalesce(seen[week_hour], 0) AS views",
        )
        .select(
            "domain", "week_hour", (total_views / weeks * share).alias("expected_views")
        )
    )


def _remove_bursts(hourly_df: DataFrame, min_views: int) -> DataFrame:
    """Sum views per high-traffic domain and hour of the week, clipping one-off bursts.

    Such bursts are the anomalies that the baseline is meant to detect. The highest weekly count is
    capped at the second highest plus a noise margin, so peaks that recur every week are preserved.
    """
    excess_expr = "greatest(counts[0] - runner_up - 4 * sqrt(runner_up + 1), 0)"
    return (
        hourly_df.groupBy(
            "domain", pmod("hour", HOURS_PER_WEEK).cast("int").alias("week_hour")
        )
        .agg(
            F.sum("views").alias("views"),
            sort_array(collect_list("views"), asc=False).alias("counts"),
        )
        .withColumn("domain_views", F.sum("views").over(Window.partitionBy("domain")))
        .filter(col("domain_views") >= min_views)
        .withColumn("runner_up", expr("coalesce(get(counts, 1), 0)"))
        .selectExpr("domain", "week_hour", f"views - {excess_expr} AS views")
    )


def forecast_week(
    views: DataFrame, weekly_profile: DataFrame, start: datetime
) -> DataFrame:
    """Return expected and actual hourly views for the week from ``start``, an hour boundary."""
    start_hour = (start - EPOCH) // HOUR
    forecast_df = weekly_profile.withColumn(
        "hour", start_hour + pmod(col("week_hour") - start_hour, HOURS_PER_WEEK)
    )
    return forecast_df.join(
        hourly_views(views, start, start + WEEK), ["domain", "hour"], "left"
    ).select(
        "domain",
        period_start(col("hour").cast("long"), HOUR).alias("hour_ts"),
        coalesce("views", lit(0)).alias("actual_views"),
        "expected_views",
    )
