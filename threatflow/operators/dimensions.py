"""Asset dimension operators: aggregate sightings, build queues, score assets and merge verdicts.

Images and scripts are stored in separate tables but processed together as ``assets``: the union of
the two dimensions, keyed by ``kind`` and ``asset_id``.

A popular library appears on a large share of all sites. Its domains are therefore kept as one row
each through every join, and are collected into an array only as the last step, when the output
schema requires one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode_outer,
    expr,
    floor,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from threatflow.config import DEFAULT_SETTINGS
from threatflow.functions.arrays import distinct_non_null
from threatflow.functions.timegrid import DAY, timestamp_lit, seconds, seconds_between
from threatflow.operators.skew import explode_balanced, skew_join
from threatflow.sources import schemas

KINDS = ("image", "script")
ASSET_KEY = ["kind", "asset_id"]
VERDICT_COLUMNS = ["threat_score", "is_suspicious", "assessed_ts"]
ASSET_COLUMNS = list(schemas.ASSETS)

Scorer = Callable[[DataFrame], DataFrame]
"""Adds ``threat_score`` to rows with ``kind``, ``asset_ref``, ``is_inline`` and ``domains``.

It may also add ``failure``. An asset with a failure gets no verdict and is retried later.
"""


def aggregate_per_asset(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per asset. Groups by id first, as Spark sorts fastest on a selective key."""
    grouped = df.groupBy("asset_id", "kind").agg(*aggregates)
    return grouped.select(*ASSET_KEY, *grouped.columns[2:])


def union_dimensions(dim_images: DataFrame, dim_scripts: DataFrame) -> DataFrame:
    """Union the image and script dimensions into one table. ``is_inline`` is null for images."""
    images = dim_images.selectExpr(
        "*", "'image' AS kind", "image_id AS asset_id", "image_url AS asset_ref"
    )
    scripts = dim_scripts.selectExpr(
        "*", "'script' AS kind", "script_id AS asset_id", "script_ref AS asset_ref"
    )
    return images.unionByName(scripts, allowMissingColumns=True).select(*ASSET_COLUMNS)


def normalize_domains(assets: DataFrame) -> DataFrame:
    """Deduplicate and sort ``domains`` and drop nulls, matching the form that merges maintain."""
    return assets.withColumn("domains", sort_array(distinct_non_null("domains")))


def explode_asset_domains(assets: DataFrame) -> DataFrame:
    """Explode ``domains`` into one row per asset and distinct non-null ``domain``.

    Input that is already exploded, such as the stored placements, is returned unchanged.
    """
    if "domains" not in assets.columns:
        return assets
    return explode_balanced(assets, "domains", distinct_non_null("domains"), "domain")


def domain_count() -> Column:
    """Return the number of distinct non-null entries in ``domains``."""
    return size(distinct_non_null("domains"))


def asset_placements(sighting_counts: DataFrame) -> DataFrame:
    """Return one row per asset and non-null domain it was seen on."""
    return (
        sighting_counts.where("domain IS NOT NULL")
        .groupBy(*ASSET_KEY, "domain")
        .agg(
            F.min("first_seen_ts").alias("first_seen_ts"),
            F.sum("sightings").alias("sightings"),
        )
    )


def dated_placements(sighting_counts: DataFrame) -> DataFrame:
    """Return each asset and non-null domain pair with its earliest ingestion time, ``known_ts``."""
    grouped = sighting_counts.where("domain IS NOT NULL").groupBy(*schemas.PLACEMENTS)
    return grouped.agg(F.min("known_ts").alias("known_ts"))


def is_known_at(as_of: datetime) -> Column:
    """Check whether a row was known by ``as_of``. A null ``known_ts`` counts as always known."""
    return col("known_ts").isNull() | (col("known_ts") <= timestamp_lit(as_of))


def dedupe_assets(sighting_counts: DataFrame) -> DataFrame:
    """Return one row per asset with its domains, first-seen time and total sighting count."""
    return aggregate_per_asset(
        sighting_counts,
        any_value("asset_ref").alias("asset_ref"),
        expr("bool_or(script_type = 'inline') AS is_inline"),
        sort_array(collect_set("domain")).alias("domains"),
        F.min("first_seen_ts").alias("first_seen_ts"),
        F.sum("sightings").alias("sightings"),
    )


def assessment_queue(sighting_counts: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the observed assets that have no dimension row.

    Known assets are filtered out first to avoid building the large domain arrays of popular ones.
    """
    return build_queue_rows(
        skew_join(sighting_counts, assets.select(*ASSET_KEY), ASSET_KEY, "left_anti")
    )


def build_queue_rows(sighting_counts: DataFrame) -> DataFrame:
    """Build one queue row per observed asset."""
    script_type = expr(
        "CASE is_inline WHEN true THEN 'inline' WHEN false THEN 'external' END"
    )
    queue = dedupe_assets(sighting_counts).withColumn("script_type", script_type)
    return queue.select(*schemas.ASSET_QUEUE)


def stage_images(sighting_counts: DataFrame, assets: DataFrame) -> DataFrame:
    """Build the queue of images awaiting a verdict."""
    return image_queue(assessment_queue(sighting_counts, assets))


def stage_scripts(sighting_counts: DataFrame, assets: DataFrame) -> DataFrame:
    """Build the queue of external and inline scripts awaiting a verdict."""
    return script_queue(assessment_queue(sighting_counts, assets))


def image_queue(queue: DataFrame) -> DataFrame:
    images = queue.where("kind = 'image'").withColumnRenamed("asset_ref", "image_url")
    return images.select(*schemas.IMAGE_QUEUE)


def script_queue(queue: DataFrame) -> DataFrame:
    scripts = queue.where("kind = 'script'").withColumnRenamed(
        "asset_ref", "script_ref"
    )
    return scripts.select(*schemas.SCRIPT_QUEUE)


def union_queues(images: DataFrame, scripts: DataFrame) -> DataFrame:
    """Union the staged image and script queues into the schema of :func:`assessment_queue`."""
    images = images.selectExpr("*", "'image' AS kind", "image_url AS asset_ref")
    scripts = scripts.selectExpr("*", "'script' AS kind", "script_ref AS asset_ref")
    return images.unionByName(scripts, allowMissingColumns=True).select(
        *schemas.ASSET_QUEUE
    )


def queue_to_tallies(queue: DataFrame) -> DataFrame:
    """Explode a queue into per-domain rows, from which :func:`build_queue_rows` can rebuild it.

    Per-domain sighting counts are not recovered.
    """
    return queue.withColumn("domain", explode_outer("domains")).drop("domains")


def column_scorer(
    score_fn: Callable[[Column], Column], column: str = "asset_ref"
) -> Scorer:
    """Build a scorer from an expression or pandas UDF of one column, by default the URL or body."""
    return lambda queue: queue.withColumn("threat_score", score_fn(col(column)))


def keyword_scorer(
    scores: Mapping[str, float], default: float, column: str = "asset_ref"
) -> Scorer:
    """Build a scorer that uses the first keyword in ``scores`` found in a text or binary column."""

    def score_keywords(content: Column) -> Column:
        text = content.cast("string")
        matches = (
            when(text.contains(keyword), score) for keyword, score in scores.items()
        )
        return coalesce(*matches, lit(default))

    return column_scorer(score_keywords, column)


def scorer_per_kind(image: Scorer, script: Scorer) -> Scorer:
    """Build a scorer that routes images to one model and scripts to another."""
    return lambda queue: image(queue.where("kind = 'image'")).unionByName(
        script(queue.where("kind = 'script'")), allowMissingColumns=True
    )


def with_inline_flag(df: DataFrame) -> DataFrame:
    """Add the dimensions' ``is_inline`` column to queue rows, unless it is already present."""
    if "is_inline" in df.columns:
        return df
    return df.withColumn("is_inline", col("script_type") == "inline")


def assess_assets(
    queue: DataFrame,
    scorer: Scorer,
    run_ts: datetime,
    suspicious_score: float = DEFAULT_SETTINGS.suspicious_score,
) -> DataFrame:
    """Return one verdict per queue or asset row, dropping rows that the scorer fails on."""
    attempts = try_scorer(queue, scorer, run_ts, suspicious_score)
    return attempts.where("failure IS NULL").drop("failure")


def try_scorer(
    queue: DataFrame, scorer: Scorer, run_ts: datetime, suspicious_score: float
) -> DataFrame:
    """Run the scorer and return each asset's verdict or ``failure``.

    If the input has one row per payload part, each asset gets the maximum score of its parts.
    """
    scored = scorer(with_inline_flag(queue))
    if "failure" not in scored.columns:
        scored = scored.withColumn("failure", lit(None).cast("string"))
    if "part" in queue.columns:
        max_aggregates = (
            F.max(name).alias(name) for name in ("threat_score", "failure")
        )
        scored = aggregate_per_asset(scored, *max_aggregates)
    score = expr("if(failure IS NULL, double(threat_score), NULL)")
    return scored.select(
        *ASSET_KEY,
        score.alias("threat_score"),
        (score >= suspicious_score).alias("is_suspicious"),
        timestamp_lit(run_ts).alias("assessed_ts"),
        "failure",
    )


def latest_verdicts(verdicts: DataFrame, *group_by: Column | str) -> DataFrame:
    """Return the latest verdict per asset and ``group_by`` columns, for a batch or a stream.

    Ties are broken by the highest ``verdict_id``.
    """
    latest = F.max(struct("assessed_ts", "verdict_id", "threat_score", "is_suspicious"))
    grouped = verdicts.groupBy("asset_id", "kind", *group_by).agg(
        latest.alias("newest")
    )
    return grouped.select("*", "newest.*").drop("newest")


def merge_verdicts(
    assets: DataFrame, verdicts: DataFrame, seen_assets: DataFrame
) -> DataFrame:
    """Return the asset rows to upsert.

    Expects at most one verdict per asset, and ``seen_assets`` from :func:`dedupe_assets`.

    A verdict replaces the stored one only if it is newer. A new asset needs both a verdict and a
    sighting. Unchanged assets are omitted, so repeating a merge returns no rows. Domains are not
    included: they are stored separately as :func:`dated_placements`.
    """
    updates = _pack_as_struct(verdicts, "verdict").join(
        _pack_as_struct(seen_assets, "seen"), ASSET_KEY, "full"
    )
    joined = updates.join(_pack_as_struct(assets, "stored"), ASSET_KEY, "left").where(
        "stored IS NOT NULL OR (verdict IS NOT NULL AND seen IS NOT NULL)"
    )
    is_newer = "verdict IS NOT NULL AND coalesce(verdict.assessed_ts > stored.assessed_ts, true)"
    merged = joined.withColumns(
        {
            "asset_ref": coalesce("stored.asset_ref", "seen.asset_ref"),
            "is_inline": expr("if(stored IS NULL, seen.is_inline, stored.is_inline)"),
            "first_seen_ts": least("stored.first_seen_ts", "seen.first_seen_ts"),
            **{
                name: expr(f"if({is_newer}, verdict.{name}, stored.{name})")
                for name in VERDICT_COLUMNS
            },
        }
    )
    value_columns = ["asset_ref", "is_inline", "first_seen_ts", *VERDICT_COLUMNS]
    change_conditions = (
        f"{name} IS DISTINCT FROM stored.{name}" for name in value_columns
    )
    return merged.where(" OR ".join(change_conditions)).select(
        *ASSET_KEY, *value_columns
    )


def first_sightings(sighting_counts: DataFrame) -> DataFrame:
    """Return one row per asset with its earliest sighting time as ``sighted_ts``."""
    return aggregate_per_asset(
        sighting_counts, F.min("first_seen_ts").alias("sighted_ts")
    )


def backdate_first_seen(assets: DataFrame) -> DataFrame:
    """Backdate ``first_seen_ts`` to ``sighted_ts`` and return only the rows that change."""
    changed = assets.where(
        "least(first_seen_ts, sighted_ts) IS DISTINCT FROM first_seen_ts"
    )
    return changed.withColumn("first_seen_ts", col("sighted_ts"))


def _pack_as_struct(df: DataFrame, name: str) -> DataFrame:
    """Pack non-key columns into a struct, omitting ``domains`` as Spark cannot prune the struct."""
    value_columns = [
        column for column in df.columns if column not in (*ASSET_KEY, "domains")
    ]
    return df.select(*ASSET_KEY, struct(*value_columns).alias(name))


def is_stale(run_ts: datetime, max_age: timedelta) -> Column:
    """Check whether an asset's verdict has no timestamp or is older than ``max_age``."""
    return col("assessed_ts").isNull() | (
        col("assessed_ts") < timestamp_lit(run_ts - max_age)
    )


def reassessment_queue(
    assets: DataFrame,
    run_ts: datetime,
    max_age: timedelta = DEFAULT_SETTINGS.verdict_max_age,
) -> DataFrame:
    """Return the assets with a stale verdict, since the content at a URL may have changed."""
    age_days = floor(
        seconds_between("assessed_ts", timestamp_lit(run_ts)) / seconds(DAY)
    )
    return (
        assets.where(is_stale(run_ts, max_age))
        .withColumns({"age_days": age_days.cast("int"), "domain_count": domain_count()})
        .select(*schemas.REASSESSMENT_QUEUE)
    )


def analyst_findings(labels: DataFrame) -> DataFrame:
    """Return ``is_malicious`` per asset with a non-null label: true if any label is malicious."""
    labeled = labels.where("is_malicious IS NOT NULL")
    return labeled.groupBy(*ASSET_KEY).agg(
        bool_or("is_malicious").alias("is_malicious")
    )
