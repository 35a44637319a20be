"""Raw page view operators: domain normalization, row validation and late data metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, when

from threatflow.functions.arrays import with_pushdown_barrier, rows_of
from threatflow.functions.domains import HOSTNAME_PATTERN, normalize_domain
from threatflow.functions.timegrid import HOUR, floor_time, add_duration, utc_date


def clean_views(raw_views: DataFrame, strict: bool = False) -> DataFrame:
    """Normalize ``domain`` in raw views. Operators that take ``views`` expect this form."""
    other_cols = [name for name in raw_views.columns if name != "domain"]
    return raw_views.select(
        with_pushdown_barrier(domain=normalize_domain("domain", strict)), *other_cols
    )


def compare_domain_normalizations(raw_views: DataFrame) -> DataFrame:
    """Compare the standard and strict normalizations of each distinct raw domain."""
    raw_domain_counts = raw_views.groupBy(col("domain").alias("raw_domain")).count()
    normalized = raw_domain_counts.withColumns(
        {
            "domain": normalize_domain("raw_domain"),
            "strict_domain": normalize_domain("raw_domain", strict=True),
        }
    )
    return normalized.selectExpr(
        "raw_domain",
        "domain",
        "strict_domain",
        "domain IS DISTINCT FROM strict_domain AS differs",
        "count AS views",
    )


def classify_raw_views(raw_views: DataFrame) -> DataFrame:
    """Add ``outcome``: ``loaded`` for valid rows, otherwise the first failed validation check.

    Valid rows get their normalized domain. Rejected rows keep their raw values for inspection.
    """
    outcome = (
        when(col("view_ts").isNull(), "no_time")
        .when(expr("cleaned IS NULL OR cleaned = ''"), "no_domain")
        .when(col("cleaned").rlike(HOSTNAME_PATTERN), "loaded")
        .otherwise("bad_domain")
    )
    return (
        raw_views.select("*", with_pushdown_barrier(cleaned=normalize_domain("domain")))
        .select("*", with_pushdown_barrier(outcome=outcome))
        .withColumn("domain", expr("if(outcome = 'loaded', cleaned, domain)"))
        .drop("cleaned")
    )


def arrived_in_time(allowed_lateness: timedelta) -> Column:
    """Check whether a view was ingested by the last run that recomputes its bucket."""
    return col("ingest_ts") <= add_duration(floor_time("view_ts"), allowed_lateness)


def late_view_loss(
    views: DataFrame, buffer_hours: Sequence[int] = (1, 3, 6, 24)
) -> DataFrame:
    """Count the views lost to late arrival and the undercounted buckets, per date and buffer length."""
    buckets = (
        views.filter("view_ts IS NOT NULL")
        .groupBy("domain", floor_time("view_ts").alias("bucket_ts"))
        .agg(
            count("*").alias("views"),
            array(*(count_if(~arrived_in_time(h * HOUR)) for h in buffer_hours)).alias(
                "lost"
            ),
        )
    )
    loss_by_buffer = buckets.select(
        utc_date("bucket_ts").alias("view_date"),
        "views",
        rows_of(
            {"buffer_hours": hours, "lost_views": col("lost")[i]}
            for i, hours in enumerate(buffer_hours)
        ),
    )
    return loss_by_buffer.groupBy("view_date", "buffer_hours").agg(
        F.sum("views").alias("views"),
        F.sum("lost_views").alias("lost_views"),
        count_if(col("lost_views") > 0).alias("short_buckets"),
    )
