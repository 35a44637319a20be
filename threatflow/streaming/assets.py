"""Streaming asset jobs: queue new assets from page views and update domains from verdicts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, least
from pyspark.sql.streaming import StreamingQuery

from threatflow.operators import dimensions
from threatflow.operators.dimensions import ASSET_KEY
from threatflow.operators.extraction import count_assets_in_views
from threatflow.operators.replay import domain_state_aggregates, join_asset_domains
from threatflow.operators.skew import skew_join
from threatflow.operators.views import clean_views
from threatflow.plans.assets import add_placements
from threatflow.session import materialize
from threatflow.sources.keyed import AssetTable, KeyedTable
from threatflow.sources.warehouse import Warehouse
from threatflow.streaming.feeds import ValidatedFeed, StreamSource
from threatflow.streaming.runtime import start_stream

AssetLookup = Callable[[DataFrame], DataFrame]
"""Returns the current dimension rows for the given ids and kinds, like ``Warehouse.assets.read``."""


def stream_new_assets(
    raw_views: StreamSource,
    current_assets: AssetLookup,
    warehouse: Warehouse,
    every: timedelta | None = None,
    cleanup_interval: int = 30,
) -> StreamingQuery:
    """Queue each observed asset that is missing from ``current_assets``, without duplicates.

    The queue table is the only state, and a batch touches only the rows of its own assets. New
    observations are merged into the existing row, so late and out-of-order page views are safe.
    Assessed assets are removed in the first batch and every ``cleanup_interval`` batches after it.
    """
    queue = warehouse.live_queue
    batch_counter = count()

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        asset_counts = materialize(count_assets_in_views(clean_views(batch_df)))
        assessed = current_assets(asset_counts.select(*queue.rows.keys)).select(
            *ASSET_KEY
        )
        unassessed = materialize(
            skew_join(asset_counts, assessed, ASSET_KEY, "left_anti")
        )
        add_placements(queue, unassessed)
        queue_rows = dimensions.build_queue_rows(unassessed)
        queue.rows.upsert(_get_changed_rows(queue.rows.beside_stored(queue_rows)))
        if next(batch_counter) % cleanup_interval == 0:
            _remove_assessed_assets(queue, current_assets)

    pages = raw_views.transform(
        lambda df: df.select("domain", "view_ts", "ingest_ts", "html")
    )
    return start_stream("new_assets", [pages], process_batch, warehouse, every)


def _get_changed_rows(sighted: DataFrame) -> DataFrame:
    merged_columns = {
        "script_type": expr("if(stored.script_type = 'inline', 'inline', script_type)"),
        "first_seen_ts": least("first_seen_ts", "stored.first_seen_ts"),
    }
    change_conditions = (
        f"{name} IS DISTINCT FROM stored.{name}" for name in merged_columns
    )
    return sighted.withColumns(merged_columns).filter(
        " OR ".join(["stored IS NULL", *change_conditions])
    )


def _remove_assessed_assets(queue: AssetTable, current_assets: AssetLookup) -> None:
    key_columns = queue.rows.keys
    assessed = materialize(
        current_assets(queue.rows.read().select(*key_columns)).select(*key_columns)
    )
    if not assessed.isEmpty():
        for table in (queue.placements, queue.rows):
            to_delete = table.read(assessed)
            table.upsert(to_delete.filter("false"), deleted=to_delete)


def stream_domain_signals(
    verdicts: StreamSource,
    current_assets: AssetLookup,
    warehouse: Warehouse,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Update the stored suspect domains from verdicts, which may arrive out of order.

    Streaming state holds the latest verdict per asset, and a listings table holds one row per
    domain and suspicious asset. A max aggregate cannot be retracted when an asset is cleared, so
    each batch re-aggregates the affected domains from their listings. With a validated feed, the
    latest verdicts are also stored in a table instead of in streaming state.
    """
    listings = warehouse.live_listings
    is_validated = isinstance(verdicts, ValidatedFeed)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        latest = (
            _upsert_latest_verdicts(batch_df, warehouse.live_verdicts)
            if is_validated
            else materialize(batch_df)
        )
        assets = current_assets(latest.select("asset_id", "kind"))
        domain_verdicts = materialize(join_asset_domains(latest, assets))
        domains = domain_verdicts.select("domain").distinct()
        existing = materialize(listings.read(domains))
        flagged = domain_verdicts.filter("is_suspicious").select(*listings.columns)
        cleared = existing.join(
            domain_verdicts.filter("is_suspicious IS NOT true"),
            listings.keys,
            "left_semi",
        )
        listings.upsert(flagged, deleted=cleared)

        updated = existing.join(
            domain_verdicts, listings.keys, "left_anti"
        ).unionByName(flagged)
        states = domains.join(
            updated.groupBy("domain").agg(*domain_state_aggregates()), "domain", "left"
        )
        states = materialize(states)
        is_clear = col("suspicious_image_count").isNull()
        warehouse.live_domains.upsert(
            states.filter(~is_clear), deleted=states.filter(is_clear)
        )

    source = verdicts if is_validated else dimensions.latest_verdicts(verdicts)
    return start_stream(
        "domain_signals",
        [source],
        process_batch,
        warehouse,
        every,
        output_mode="update",
    )


def _upsert_latest_verdicts(verdicts: DataFrame, table: KeyedTable) -> DataFrame:
    """Upsert the latest verdict for each asset in the batch into ``table`` and return those rows."""
    incoming = materialize(
        dimensions.latest_verdicts(verdicts.dropna(subset=table.keys))
    )
    existing = table.read(incoming.select(*table.keys))
    latest = materialize(dimensions.latest_verdicts(incoming.unionByName(existing)))
    table.upsert(latest)
    return latest
