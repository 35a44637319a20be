"""Extract asset sightings from pages: one row per image or script on each viewed page.

HTML is parsed and dropped in the task that reads it, so only the extracted tags are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, explode, expr, lit, sha2, when

from threatflow.functions import markup
from threatflow.functions.arrays import with_pushdown_barrier

URL_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"

DataFrameTransform = Callable[[DataFrame], DataFrame]
"""Repartitions or sorts parsed pages: still one row per page, with ``tags`` replacing ``html``."""


def extract_assets(
    pages: DataFrame, layout_fn: DataFrameTransform | None = None
) -> DataFrame:
    """Return one row per ``img`` or ``script`` tag that has a source or a body, keeping duplicates.

    ``html`` is replaced by ``kind``, ``script_type`` and ``asset_ref``, which is the decoded
    ``src`` or, if there is none, the script body. All other columns are passed through.
    """
    return _parse_tags(_find_tags(pages, layout_fn))


def _find_tags(
    pages: DataFrame, layout_fn: DataFrameTransform | None = None
) -> DataFrame:
    if layout_fn is None:
        return pages.withColumn("tag", explode(markup.extract_asset_tags("html"))).drop(
            "html"
        )
    page_tags = pages.select(
        "*", with_pushdown_barrier(tags=markup.pack_asset_tags("html"))
    ).drop("html")
    transformed = layout_fn(page_tags.filter("tags != ''"))
    return transformed.withColumn(
        "tag", explode(markup.unpack_asset_tags("tags"))
    ).drop("tags")


def _parse_tags(tags: DataFrame) -> DataFrame:
    passthrough_columns = [name for name in tags.columns if name != "tag"]
    with_src = tags.withColumn("src", markup.extract_tag_src("tag"))
    with_src = with_src.withColumn(
        "src", markup.trim_whitespace(markup.decode_entities(col("src")))
    )
    is_script = markup.is_script_tag("tag")
    has_source = col("src") != ""
    return with_src.select(
        *passthrough_columns,
        with_pushdown_barrier(
            kind=when(is_script, "script").otherwise("image"),
            script_type=when(
                is_script, when(has_source, "external").otherwise("inline")
            ),
            asset_ref=when(has_source, col("src")).otherwise(
                markup.trim_whitespace(markup.extract_tag_body("tag"))
            ),
        ),
    ).filter("asset_ref != ''")


def resolve_asset_urls(assets: DataFrame) -> DataFrame:
    """Resolve relative URLs against ``https://<domain>``.

    The same path on two sites therefore identifies two different assets. A relative URL on a page
    without a domain cannot be resolved and is dropped.
    """
    ref = col("asset_ref")
    is_resolved = expr("script_type <=> 'inline'") | (
        ref.contains(":") & ref.rlike(URL_SCHEME)
    )
    separator = when(ref.startswith("/"), "").otherwise("/")
    resolved_ref = (
        when(is_resolved, ref)
        .when(ref.startswith("//"), concat(lit("https:"), ref))
        .otherwise(concat(lit("https://"), "domain", separator, ref))
    )
    is_resolvable = expr("domain != ''") | is_resolved | ref.startswith("//")
    return assets.filter(is_resolvable).withColumn("asset_ref", resolved_ref)


def fingerprint(value: Column | str) -> Column:
    """Return the id of a URL, script body or payload: its SHA-256 hash in lowercase hex."""
    return sha2(value, 256)


def with_asset_ids(assets: DataFrame) -> DataFrame:
    """Add ``asset_id``, the hash of the full URL or of the inline body."""
    return assets.withColumn("asset_id", fingerprint("asset_ref"))


def asset_sightings(
    views: DataFrame, layout_fn: DataFrameTransform | None = None
) -> DataFrame:
    """Return one row per asset in each of the cleaned ``views``, with its id and view columns."""
    return with_asset_ids(resolve_asset_urls(extract_assets(views, layout_fn)))


def count_assets_in_views(views: DataFrame, *group_by: str) -> DataFrame:
    """Count :func:`asset_sightings` per asset, domain and the ``group_by`` view columns.

    The other view columns are replaced by ``sightings``, ``first_seen_ts`` and ``known_ts``, the
    earliest ingestion time. Sites serve the same tags repeatedly, so tags are aggregated first and
    each distinct tag is decoded and hashed once. An asset that a site references through several
    different tags gets one row for each.
    """
    tag_counts = (
        _find_tags(views)
        .groupBy("domain", "tag", *group_by)
        .agg(*_sighting_aggregates())
    )
    return with_asset_ids(resolve_asset_urls(_parse_tags(tag_counts)))


def aggregate_sightings(sightings: DataFrame) -> DataFrame:
    """Count previously extracted sightings per asset and domain.

    Hashes do not compress, so recomputing ``asset_id`` afterwards is cheaper than shuffling it.
    """
    counts = sightings.groupBy("kind", "asset_ref", "script_type", "domain").agg(
        *_sighting_aggregates()
    )
    return with_asset_ids(counts).select("asset_id", *counts.columns)


def _sighting_aggregates() -> list[Column]:
    return [
        count("*").alias("sightings"),
        F.min("view_ts").alias("first_seen_ts"),
        F.min("ingest_ts").alias("known_ts"),
    ]
