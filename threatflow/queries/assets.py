"""Image and script queries: extraction, assessment queues, verdicts, content and exposure."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from threatflow.config import Settings
from threatflow.functions.timegrid import SLOT
from threatflow.operators import (
    content,
    dimensions,
    exposure,
    extraction,
    logos,
    lookalikes,
    sketches,
    variants,
)
from threatflow.plans import assessment, cycle
from threatflow.plans import assets as jobs
from threatflow.plans import content as content_jobs
from threatflow.plans.intake import validate_view_files
from threatflow.queries.common import (
    KEYWORD_SCORER,
    PAYLOAD_SCORER,
    RUN_TS,
    Dataset,
    make_failing_scorer,
)
from threatflow.sources import schemas
from threatflow.sources.inputs import BRANDS, LOGOS, IMAGE_PIXELS, VERDICTS
from threatflow.sources.warehouse import Warehouse

_TAG_COLUMNS = ["kind", "asset_ref", "script_type", "domain", "view_ts"]


def extract_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every image and script from the viewed pages, leaving their sources unresolved."""
    return extraction.extract_assets(Dataset(spark, folder).views()).select(
        *_TAG_COLUMNS
    )


def resolve_asset_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each domain's distinct asset sources to absolute URLs."""
    url_assets = extract_assets(spark, folder).filter(
        "script_type IS DISTINCT FROM 'inline'"
    )
    distinct_sources = (
        url_assets.drop("view_ts").distinct().selectExpr("*", "asset_ref AS src")
    )
    resolved = extraction.resolve_asset_urls(distinct_sources)
    return resolved.selectExpr("domain", "kind", "src", "asset_ref AS url")


def asset_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the asset ids each domain serves, one row per pair to avoid unbounded arrays."""
    return dimensions.asset_placements(Dataset(spark, folder).tallies())


def asset_extraction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Extract assets from all pages, resolve URLs, assign ids and return the stored occurrences."""
    warehouse = Warehouse.scratch(spark)
    jobs.run_extraction(Dataset(spark, folder), warehouse)
    return warehouse.extracted_assets.read().select(*schemas.ASSET_OCCURRENCES)


def dedupe_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct asset, assessed or not, with its domains and first-seen timestamp."""
    return dimensions.dedupe_assets(Dataset(spark, folder).tallies())


def _build_staged_warehouse(
    data: Dataset, run_ts: datetime, stage_fn: Callable[..., None]
) -> Warehouse:
    """Create a warehouse with the extracted assets and the queue ``stage_fn`` builds from them."""
    warehouse = Warehouse.scratch(data.spark)
    view_files = validate_view_files(data, warehouse, run_ts, tolerated=("empty",))
    jobs.extract_new_pages(
        view_files,
        run_ts,
        then=lambda asset_counts: stage_fn(asset_counts, data.assets(), warehouse),
    )
    return warehouse


def stage_images_job(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Write and return the queue of extracted images that have not been assessed."""
    return _build_staged_warehouse(
        Dataset(spark, folder), run_ts, jobs.run_image_staging
    ).image_queue.read()


def stage_scripts_job(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Write and return the queue of extracted scripts that have not been assessed."""
    return _build_staged_warehouse(
        Dataset(spark, folder), run_ts, jobs.run_script_staging
    ).script_queue.read()


def assess_assets(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return the keyword scorer's verdicts for the queued assets without writing them."""
    return dimensions.assess_assets(
        Dataset(spark, folder).queue(), KEYWORD_SCORER, run_ts
    )


def asset_assessment_job(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Assess assets from raw pages with the keyword scorer and return both updated dimensions."""
    warehouse = Warehouse.scratch(spark)
    jobs.run_assessment(Dataset(spark, folder), warehouse, run_ts, KEYWORD_SCORER)
    return jobs.read_stored_assets(warehouse)


def merge_verdicts(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Upsert the verdict feed and all asset occurrences into both dimensions, and return them."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    jobs.run_verdict_merge(data, data.tallies(), warehouse, run_ts)
    return jobs.read_stored_assets(warehouse)


def reassessment_queue(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Write and return the queue of assets with a stale verdict."""
    warehouse = Warehouse.scratch(spark)
    jobs.run_reassessment_queue(Dataset(spark, folder).assets(), warehouse, run_ts)
    return warehouse.reassessment_queue.read()


def asset_reassessment_job(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Rescore stale assets with the keyword scorer and return both updated dimensions."""
    warehouse = Warehouse.scratch(spark)
    jobs.run_reassessment(Dataset(spark, folder), warehouse, run_ts, KEYWORD_SCORER)
    return jobs.read_stored_assets(warehouse)


def lookalike_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find viewed domains that mimic a protected brand by name, digit substitution or typo."""
    data = Dataset(spark, folder)
    return lookalikes.lookalike_domains(data.views(), data.read(BRANDS))


def prioritize_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the full assessment queue ranked by priority, lookalike domains first."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    jobs.run_queue_ranking(data, data.tallies(), data.assets(), warehouse)
    return warehouse.ranked_queue.read()


def priority_assessment_job(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Drain the queue in priority order and return the outcome for each asset.

    Each run processes up to a third of the initial queue, lookalike domains first. In the first
    run the stub model fails on one in sixteen ids, and those assets are retried.
    """
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    jobs.queue_new_pages(
        validate_view_files(data, warehouse, run_ts, tolerated=("empty",)), run_ts
    )
    settings = Settings(
        scoring_capacity=math.ceil(
            assessment.read_assessment_queue(warehouse).count() / 3
        )
    )
    scorer = make_failing_scorer("f")
    while cycle.run_priority_assessment(data, warehouse, run_ts, scorer, settings):
        run_ts = run_ts + SLOT
        scorer = make_failing_scorer()
    return assessment.build_queue_history(warehouse)


def fetch_asset_content(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Download queued and stale URLs from public hosts and return the stored download log."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    content_jobs.run_content_fetch(data.tallies(), data.assets(), warehouse, run_ts)
    return warehouse.downloads.read()


def content_asset_ids(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return each observed asset's content hash, which changes on a swap and is shared by copies."""
    data = Dataset(spark, folder)
    observed_assets = dimensions.dedupe_assets(data.tallies())
    return content.content_asset_ids(observed_assets, data.fetches(), run_ts)


def content_swaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return fetches where a URL's content changed, flagging those that invalidate a verdict."""
    data = Dataset(spark, folder)
    return content.content_swaps(data.fetches(), data.assets())


def content_swap_reassessment_job(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Rescore the payload of assets whose content changed since their verdict; return all assets."""
    warehouse = Warehouse.scratch(spark)
    content_jobs.run_swap_reassessment(
        Dataset(spark, folder), warehouse, run_ts, PAYLOAD_SCORER
    )
    assets = jobs.read_stored_assets(warehouse)
    return assets.join(
        warehouse.swap_queue.read(), dimensions.ASSET_KEY, "left"
    ).selectExpr(
        *dimensions.ASSET_KEY,
        *dimensions.VERDICT_COLUMNS,
        "if(content_id IS NULL, is_suspicious, was_suspicious) AS was_suspicious",
        "content_id",
    )


def suspicious_content_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find unflagged URLs whose content is byte-identical to a suspicious asset."""
    data = Dataset(spark, folder)
    return content.suspicious_content_copies(data.fetches(), data.assets())


def image_content_assessment(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Assess queued images that have a payload or pixel data and return their new dimension rows."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    verdicts = content_jobs.run_image_content_assessment(
        data, data.tallies(), warehouse, run_ts
    )
    evidence = verdicts.selectExpr(
        "asset_id AS image_id",
        "content_id",
        "known_copies",
        "malicious_copies",
        "copied_brand",
    )
    return warehouse.dim_images.read().join(evidence, "image_id")


def fake_logo_domains(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Find domains that display a copy of a protected brand's logo but do not belong to it."""
    data = Dataset(spark, folder)
    image_grids = logos.latest_picture_grids(data.read(IMAGE_PIXELS), run_ts)
    logo_matches = logos.with_logo_matches(
        image_grids, data.read(LOGOS), data.read(BRANDS)
    )
    return logos.fake_logo_domains(data.tallies(), logo_matches, data.suspects())


def script_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find unflagged inline scripts that are near-duplicates of a suspicious one."""
    return variants.script_variants(Dataset(spark, folder).assets())


def known_asset_new_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find known suspicious assets on domains not yet listed in their dimension row."""
    data = Dataset(spark, folder)
    return exposure.known_asset_new_domains(data.tallies(), data.assets())


def assessment_load_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily asset occurrences and the new assets left to assess after deduplication."""
    data = Dataset(spark, folder)
    return exposure.assessment_load_daily(data.views(), data.assets())


def third_party_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the third-party hosts that pages load assets from, with suspicious asset counts."""
    data = Dataset(spark, folder)
    return exposure.third_party_hosts(data.tallies(), data.assets())


def detection_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how long each flagged asset was served, and to how many users, before detection."""
    data = Dataset(spark, folder)
    return exposure.detection_lag(data.views(), data.read(VERDICTS))


def approx_asset_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct domain and user counts for each asset."""
    return sketches.estimate_asset_reach(
        extraction.asset_sightings(Dataset(spark, folder).views())
    )
