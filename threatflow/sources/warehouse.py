"""The catalog database containing all tables maintained by the jobs."""

from __future__ import annotations

import hashlib
from functools import cached_property
from threading import Lock
from typing import Any

from pyspark.sql import SparkSession

from threatflow.functions.timegrid import HOUR, SLOT
from threatflow.session import get_file_status, new_scratch_path, get_task_count
from threatflow.sources import schemas
from threatflow.sources.daily import BatchTable, DailyTable, DeliveryTable
from threatflow.sources.keyed import AssetTable, KeyedTable
from threatflow.sources.tables import (
    OverwriteTable,
    AppendOnlyTable,
    ProgressMarkerTable,
    RunNotificationTable,
    SnapshotTable,
    View,
)

_VERDICT_AND_OCCURRENCE_COLUMNS = (
    "threat_score, is_suspicious, domains, first_seen_ts, assessed_ts"
)
# Maps each view name to its select list and filter condition.
_VIEW_DEFINITIONS = {
    "clean_domain_views": (", ".join(schemas.VIEWS), "outcome = 'loaded'"),
    "quarantined_views": (", ".join(schemas.TRIAGED_VIEWS), "outcome != 'loaded'"),
    "dim_images": (
        f"asset_id AS image_id, asset_ref AS image_url, {_VERDICT_AND_OCCURRENCE_COLUMNS}",
        "kind = 'image'",
    ),
    "dim_scripts": (
        f"asset_id AS script_id, asset_ref AS script_ref, is_inline, {_VERDICT_AND_OCCURRENCE_COLUMNS}",
        "kind = 'script'",
    ),
}
_FILE_LOG_SPEC = (
    schemas.DELIVERED_FILES,
    {"delivery_date": "date", "run_block": "int", "is_ahead": "int"},
)
# Readers hold an entire row group in memory, uncompressed. By default the writer checks row group
# size only occasionally and only after compression, which can badly underestimate a malicious
# payload.
_SMALL_ROW_GROUP_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary#payload": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


class _LockedCachedProperty(cached_property):
    """A cached property that blocks other threads while its value is being initialized.

    A table being registered over existing files looks empty until its partitions are recovered.
    """

    def __get__(self, warehouse: Warehouse | None, owner: type | None = None) -> Any:
        if warehouse is None:
            return self
        with warehouse.declaring.setdefault(self.attrname, Lock()):
            return super().__get__(warehouse, owner)


def _table(
    table_cls: type,
    name: str,
    *table_args: Any,
    views: tuple[str, ...] = (),
    bucketed: bool = False,
    **table_kwargs: Any,
) -> Any:
    def create_table(warehouse: Warehouse) -> Any:
        qualified_name = f"{warehouse.database}.{name}"
        location = f"{warehouse.location}/{name}"
        bucket_kwargs = {"buckets": warehouse.key_buckets} if bucketed else {}
        table = table_cls(
            warehouse.spark,
            qualified_name,
            location,
            *table_args,
            **table_kwargs,
            **bucket_kwargs,
        )
        for view in views:
            _create_view(warehouse, view, table.name)
        return table

    return _LockedCachedProperty(create_table)


def _create_view(warehouse: Warehouse, name: str, source_table: str) -> View:
    columns, condition = _VIEW_DEFINITIONS[name]
    query = f"SELECT {columns} FROM {source_table} WHERE {condition}"
    return View(warehouse.spark, f"{warehouse.database}.{name}", query)


def _view_property(table_attr: str, name: str) -> Any:
    return cached_property(
        lambda warehouse: _create_view(
            warehouse, name, getattr(warehouse, table_attr).name
        )
    )


class Warehouse:
    """All warehouse tables under one root directory. Each is created lazily on first access."""

    marks = _table(ProgressMarkerTable, "job_marks")
    delivered_files = _table(AppendOnlyTable, "delivered_files", *_FILE_LOG_SPEC)
    quarantined_files = _table(
        OverwriteTable, "quarantined_files", schemas.INVALID_FILES
    )
    listed_folders = _table(OverwriteTable, "listed_folders", schemas.LISTED_FOLDERS)
    recent_checks = _table(RunNotificationTable, "recent_checks", schemas.CHECK_RUNS)
    delivered_sms_files = _table(
        AppendOnlyTable, "delivered_sms_files", *_FILE_LOG_SPEC
    )
    quarantined_sms_files = _table(
        OverwriteTable, "quarantined_sms_files", schemas.INVALID_FILES
    )
    listed_sms_folders = _table(
        OverwriteTable, "listed_sms_folders", schemas.LISTED_FOLDERS
    )
    recent_sms_checks = _table(
        RunNotificationTable, "recent_sms_checks", schemas.CHECK_RUNS
    )
    delivered_verdict_files = _table(
        AppendOnlyTable, "delivered_verdict_files", *_FILE_LOG_SPEC
    )
    quarantined_verdict_files = _table(
        OverwriteTable, "quarantined_verdict_files", schemas.INVALID_FILES
    )
    listed_verdict_folders = _table(
        OverwriteTable, "listed_verdict_folders", schemas.LISTED_FOLDERS
    )
    recent_verdict_checks = _table(
        RunNotificationTable, "recent_verdict_checks", schemas.CHECK_RUNS
    )

    triaged_views = _table(
        DailyTable,
        "triaged_views",
        schemas.TRIAGED_VIEWS,
        "view_date",
        split_by={"outcome": "string"},
        views=("clean_domain_views", "quarantined_views"),
    )
    clean_views = _view_property("triaged_views", "clean_domain_views")
    quarantine = _view_property("triaged_views", "quarantined_views")
    buckets = _table(
        DailyTable,
        "agg_domain_views_5min",
        schemas.BUCKETS,
        "view_date",
        "bucket_ts",
        segment=SLOT,
        sort_by="bucket_ts",
    )
    user_sketches = _table(
        DailyTable,
        "agg_domain_users_5min",
        schemas.USER_SKETCHES,
        "view_date",
        "bucket_ts",
        HOUR,
    )
    profile = _table(
        DailyTable,
        "agg_domain_hourly_offset",
        schemas.TRAFFIC_PROFILE,
        "view_date",
        sort_by="minute_offset",
    )
    anomalies = _table(
        DailyTable,
        "agg_domain_traffic_anomaly",
        schemas.ANOMALIES,
        "run_date",
        "run_ts",
        HOUR,
    )
    traffic_runs = _table(
        DailyTable, "finished_traffic_runs", schemas.RUNS, "run_date", "run_ts"
    )

    extracted_assets = _table(
        DeliveryTable,
        "raw_extracted_assets",
        schemas.EXTRACTED_ASSETS,
        "ingest_date",
        "ingest_ts",
    )
    image_queue = _table(OverwriteTable, "stg_dim_images", schemas.IMAGE_QUEUE)
    script_queue = _table(OverwriteTable, "stg_dim_scripts", schemas.SCRIPT_QUEUE)
    ranked_queue = _table(
        OverwriteTable, "ranked_assessment_queue", schemas.RANKED_QUEUE
    )
    attempts = _table(
        DailyTable, "assessment_attempts", schemas.ATTEMPTS, "run_date", "assessed_ts"
    )
    reassessment_queue = _table(
        OverwriteTable, "reassessment_queue", schemas.REASSESSMENT_QUEUE
    )
    swap_queue = _table(OverwriteTable, "content_swap_queue", schemas.SWAP_QUEUE)
    assets = _table(
        AssetTable,
        "dim_assets",
        schemas.ASSETS,
        views=("dim_images", "dim_scripts"),
        bucketed=True,
    )
    dim_images = _view_property("assets", "dim_images")
    dim_scripts = _view_property("assets", "dim_scripts")
    downloads = _table(
        DailyTable,
        "asset_downloads",
        schemas.DOWNLOADS,
        "fetch_date",
        "fetched_ts",
        HOUR,
        file_options=_SMALL_ROW_GROUP_OPTIONS,
    )
    evidence_ledger = _table(OverwriteTable, "evidence_ledger", schemas.EVIDENCE_LEDGER)

    signals = _table(SnapshotTable, "int_domain_signals", schemas.SIGNALS)
    signal_runs = _table(
        DailyTable, "finished_signal_runs", schemas.RUNS, "run_date", "run_ts"
    )
    image_blocks = _table(
        SnapshotTable, "agg_domain_blocking_by_image", schemas.IMAGE_BLOCKS
    )
    script_blocks = _table(
        SnapshotTable, "agg_domain_blocking_by_script", schemas.SCRIPT_BLOCKS
    )
    sms_blocks = _table(SnapshotTable, "agg_sms_blocking", schemas.SMS_BLOCKS)
    blocklist = _table(OverwriteTable, "domain_blocklist", schemas.BLOCKLIST)
    state_snapshots = _table(
        SnapshotTable, "domain_state_snapshots", schemas.STATE_SNAPSHOTS
    )
    domain_history = _table(
        KeyedTable,
        "dim_domain_history",
        schemas.DOMAIN_HISTORY,
        ["domain", "valid_from"],
    )
    decision_history = _table(
        KeyedTable,
        "dim_decision_history",
        schemas.DECISION_HISTORY,
        ["domain", "valid_from"],
    )

    live_counts = _table(
        BatchTable,
        "live_view_counts",
        schemas.LIVE_COUNTS,
        "view_date",
        "bucket_ts",
        HOUR,
    )
    live_queue = _table(
        AssetTable, "live_asset_queue", schemas.ASSET_QUEUE, bucketed=True
    )
    live_verdicts = _table(
        KeyedTable,
        "live_verdicts",
        schemas.LIVE_VERDICTS,
        ["asset_id", "kind"],
        bucketed=True,
    )
    live_listings = _table(
        KeyedTable,
        "live_suspicious_listings",
        schemas.LIVE_LISTINGS,
        list(schemas.PLACEMENTS),
    )
    live_domains = _table(
        KeyedTable, "live_suspect_domains", schemas.LIVE_DOMAINS, ["domain"]
    )
    live_sms = _table(
        KeyedTable,
        "live_sms_decisions",
        schemas.LIVE_SMS_DECISIONS,
        ["sms_id"],
        "signals_ts",
    )
    live_mentions = _table(
        BatchTable,
        "live_mentions",
        schemas.MENTIONS,
        "received_date",
        "received_ts",
        HOUR,
    )
    live_visits = _table(
        BatchTable, "live_suspect_visits", schemas.VISITS, "view_date", "view_ts", HOUR
    )
    lure_visits = _table(
        KeyedTable,
        "lure_visits",
        schemas.LURE_VISITS,
        ["view_ts", "sms_id", "user_id", "domain"],
        "view_ts",
    )

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        key_buckets: int | None = None,
    ) -> None:
        """Open the warehouse at ``location``, an absolute path or a URI.

        Args:
            database: the catalog database name. Defaults to a name derived from the location.
            key_buckets: the bucket count for new dimension tables. Defaults to the number of
                shuffle partitions.
        """
        self.spark = spark
        self.declaring: dict[str, Lock] = {}
        self._wanted_buckets = key_buckets or get_task_count(spark)
        self.location = location.rstrip("/")
        digest = hashlib.sha256(self.location.encode()).hexdigest()
        self.database = database or f"threatflow_{digest[:16]}"
        if not self.database.isidentifier():
            raise ValueError(f"{self.database!r} is not a valid database name")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :location",
            {"location": self.location},
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark))

    @_LockedCachedProperty
    def key_buckets(self) -> int:
        """The dimension tables' bucket count, persisted because their files do not record it."""
        if self.marks.get("key_buckets") is None:
            self.marks.set("key_buckets", self._wanted_buckets)
        return self.marks.get("key_buckets")

    def holds(self, table: str) -> bool:
        """Return whether the table exists in storage, without creating it."""
        return get_file_status(self.spark, f"{self.location}/{table}") is not None

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state, next to its sink tables."""
        return f"{self.location}/_streams/{stream_name}"
