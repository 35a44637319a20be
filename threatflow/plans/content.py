"""Jobs that download the content at asset URLs and use it to assess the assets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from threatflow.config import DEFAULT_SETTINGS, Settings
from threatflow.functions.timegrid import SLOT, timestamp_lit, require_slot_aligned
from threatflow.operators import content, dimensions, fetching, logos
from threatflow.operators.dimensions import ASSET_KEY, Scorer
from threatflow.operators.skew import skew_join
from threatflow.plans import assessment
from threatflow.plans.assets import open_dimensions, upsert_verdicts, read_stored_assets
from threatflow.plans.learning import train_image_content_model
from threatflow.session import materialize, new_scratch_path
from threatflow.sources import web
from threatflow.sources.inputs import (
    BRANDS,
    FETCHES,
    LABELS,
    LOGOS,
    IMAGE_PIXELS,
    Inputs,
)
from threatflow.sources.warehouse import Warehouse


def read_all_fetches(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Combine the input fetch log with the downloads stored in the warehouse."""
    return content.build_fetch_log(inputs.read(FETCHES), warehouse.downloads.read())


def run_content_fetch(
    sighting_counts: DataFrame,
    assets: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime,
    settings: Settings = DEFAULT_SETTINGS,
    download: fetching.Downloader = web.download,
) -> None:
    """Download and store the content of queued and stale URLs, overwriting only this run's rows."""
    run_ts = require_slot_aligned(run_ts)
    queue = dimensions.assessment_queue(sighting_counts, assets)
    recent_downloads = warehouse.downloads.read(run_ts - settings.refetch_after, run_ts)
    due_urls = fetching.select_due_urls(
        queue, assets, recent_downloads, run_ts, settings.verdict_max_age
    )
    downloads = fetching.fetch_urls(due_urls, run_ts, settings.fetch_timeout, download)
    warehouse.downloads.replace_window(downloads, run_ts, run_ts + SLOT)


def run_swap_reassessment(
    inputs: Inputs,
    warehouse: Warehouse,
    run_ts: datetime,
    scorer: Scorer,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Queue and rescore the assets whose content changed after their verdict.

    The scorer receives one row per ``part`` of an asset's current content, with that part's
    ``payload``. Scorers built with ``scoring.content_scorer`` read the parts in order. Assets that
    fail scoring remain pending.
    """
    run_ts = require_slot_aligned(run_ts)
    fetches = read_all_fetches(inputs, warehouse)
    open_dimensions(inputs, warehouse, run_ts, settings)
    assets = read_stored_assets(warehouse)
    warehouse.swap_queue.replace(content.swapped_assets(fetches, assets, run_ts))
    pending = assessment.filter_unattempted_assets(
        warehouse.swap_queue.read(), "swapped", warehouse, run_ts
    )
    asset_domains = warehouse.assets.read(pending.select("asset_id", "kind")).select(
        *ASSET_KEY, "domains"
    )
    payload_parts = content.join_payload_parts(
        pending.join(asset_domains, ASSET_KEY), fetches
    )
    verdicts = assessment.score_and_log_attempts(
        payload_parts, "swapped", warehouse, run_ts, scorer, settings
    )
    upsert_verdicts(warehouse, verdicts)


def score_image_contents(
    inputs: Inputs, warehouse: Warehouse, run_ts: datetime
) -> DataFrame:
    """Score every URL with fetched bytes or pixel data, using a model trained on known images."""
    fetches = read_all_fetches(inputs, warehouse)
    byte_features = content.with_byte_grams(
        content.current_content(fetches, run_ts), fetches
    )
    logo_features = logos.with_logo_matches(
        logos.latest_picture_grids(inputs.read(IMAGE_PIXELS), run_ts),
        inputs.read(LOGOS),
        inputs.read(BRANDS),
    )
    return train_image_content_model(
        byte_features.join(logo_features, ["asset_id", "url"], "full"),
        read_stored_assets(warehouse),
        _findings(inputs, run_ts),
        new_scratch_path(warehouse.spark),
    )


def run_image_content_assessment(
    inputs: Inputs,
    sighting_counts: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert a verdict for each queued image that has fetched bytes or pixel data.

    An image's score is the malicious share of known assets with identical bytes, falling back to
    the model score if there are none. Returns the verdicts with their supporting evidence.
    """
    open_dimensions(inputs, warehouse, run_ts, settings)
    assets = read_stored_assets(warehouse)
    image_sightings = sighting_counts.filter("kind = 'image'")
    queued_sightings = materialize(
        skew_join(image_sightings, assets.select(*ASSET_KEY), ASSET_KEY, "left_anti")
    )
    queued_keys = queued_sightings.select(*ASSET_KEY).distinct()
    match_scores = content.score_by_content_matches(
        queued_keys,
        assets,
        _findings(inputs, run_ts),
        read_all_fetches(inputs, warehouse),
        run_ts,
    )
    model_scores = score_image_contents(inputs, warehouse, run_ts).selectExpr(
        "asset_id",
        "content_id",
        "array_min(copied.brand) AS copied_brand",
        "threat_score",
    )
    verdicts = materialize(
        queued_keys.join(model_scores, "asset_id")
        .join(match_scores, ASSET_KEY, "left")
        .fillna(0, ["known_copies", "malicious_copies"])
        .withColumn("threat_score", coalesce("malicious_share", "threat_score"))
        .withColumn("is_suspicious", col("threat_score") >= settings.suspicious_score)
        .withColumn("assessed_ts", timestamp_lit(run_ts))
    )
    upsert_verdicts(warehouse, verdicts, queued_sightings)
    return verdicts


def _findings(inputs: Inputs, run_ts: datetime) -> DataFrame:
    labels = inputs.read(LABELS).filter(col("labeled_ts") <= timestamp_lit(run_ts))
    return dimensions.analyst_findings(labels)
