"""Asset jobs: extract assets from pages, queue and score them, and update the dimensions."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, pmod, unix_date, xxhash64

from threatflow.config import DEFAULT_SETTINGS, Settings
from threatflow.functions.arrays import with_pushdown_barrier
from threatflow.functions.timegrid import (
    DAY,
    timestamp_lit,
    start_of_day,
    require_slot_aligned,
    utc_date,
)
from threatflow.operators import dimensions, extraction, lookalikes
from threatflow.operators.dimensions import ASSET_KEY, Scorer
from threatflow.operators.skew import skew_join, split_like
from threatflow.operators.views import clean_views
from threatflow.plans import assessment
from threatflow.plans.intake import (
    FileBatch,
    ValidatedFiles,
    FeedValidation,
    validate_view_files,
    read_valid_verdicts,
)
from threatflow.session import (
    bounded_scans,
    in_short_files,
    materialize,
    run_concurrently,
    temporary_folder,
    with_concurrent_writers,
)
from threatflow.sources.inputs import BRANDS, DIM_IMAGES, DIM_SCRIPTS, VIEWS, Inputs
from threatflow.sources.keyed import AssetTable, KeyedTable
from threatflow.sources.landing import FAULTS, read_validated_table
from threatflow.sources.tables import remembered_partitions
from threatflow.sources.warehouse import Warehouse

# Watermark keys: the last delivery run whose sightings were loaded, and the last one also staged.
_LOADED = "loaded_run"
_STAGED = "staged_run"

# Approximate limits on the pages and input file bytes per task when writing sightings.
PAGES_PER_TASK = 100_000
BYTES_PER_TASK = 32 << 20
_SAMPLED_PER_TASK = 1_000
# Pages decompress to many times their file size, and a task holds the tags of every page it scans.
SEARCHED_BYTES_PER_TASK = 16 << 20
# Sort and shuffle each buffer a task's tags. Above this many pages, an extra split pass pays off.
SORTED_PAGES_PER_TASK = 4 * PAGES_PER_TASK
# Open writers use memory. A task that needs more (many low-volume days) sorts its remaining rows.
OPEN_FILES_PER_TASK = 16


def read_input_assets(inputs: Inputs) -> DataFrame:
    """Read the image and script dimensions from the input directory."""
    return dimensions.union_dimensions(
        inputs.read(DIM_IMAGES), inputs.read(DIM_SCRIPTS)
    )


def read_stored_assets(warehouse: Warehouse) -> DataFrame:
    """Read the current image and script dimensions from the warehouse."""
    return warehouse.assets.read()


def read_suspicious_listings(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored suspicious asset and ``domain``, scanning each table once.

    Only the domains of suspicious assets are shuffled.
    """
    suspicious_assets = materialize(
        warehouse.assets.rows.read(where=col("is_suspicious"))
    )
    keys = suspicious_assets.select("asset_id", "kind")
    placements = warehouse.assets.placements.read(keys, where=col("domain").isNotNull())
    return skew_join(placements, suspicious_assets, ASSET_KEY)


def open_dimensions(
    inputs: Inputs,
    warehouse: Warehouse,
    run_ts: datetime | None,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Bootstrap the dimensions from the input directory if they are not initialized yet."""
    if warehouse.assets.rows.is_new() or warehouse.assets.placements.is_new():
        input_dims = (
            read_validated_table(inputs, table) for table in (DIM_IMAGES, DIM_SCRIPTS)
        )
        known_ts = settings.dimensions_as_of or run_ts and start_of_day(run_ts)
        initialize_dimensions(
            dimensions.union_dimensions(*input_dims), warehouse, known_ts
        )


def initialize_dimensions(
    assets: DataFrame, warehouse: Warehouse, known_ts: datetime | None = None
) -> None:
    """Seed a new warehouse's dimensions with ``assets``. Existing tables are never overwritten."""
    placements = dimensions.explode_asset_domains(assets.select(*ASSET_KEY, "domains"))
    placements = placements.withColumn(
        "known_ts", timestamp_lit(known_ts) if known_ts else lit(None)
    )

    def seed_if_new(table: KeyedTable, df: DataFrame) -> None:
        if table.is_new():
            table.upsert(df)

    run_concurrently(
        warehouse.spark,
        lambda: seed_if_new(warehouse.assets.rows, assets),
        lambda: seed_if_new(warehouse.assets.placements, placements),
    )


def add_placements(table: AssetTable, tallies: DataFrame) -> None:
    """Upsert asset-domain pairs that are new or have an earlier ``known_ts`` than the stored row.

    Assets gain domains without being rescored, so a known threat also blocks any new domain it
    appears on.
    """
    incoming = dimensions.dated_placements(table.placements.in_buckets(tallies))
    joined = table.placements.beside_stored(incoming)
    table.placements.upsert(
        joined.filter("stored IS NULL OR known_ts < stored.known_ts")
    )


def upsert_verdicts(
    warehouse: Warehouse, verdicts: DataFrame, tallies: DataFrame | None = None
) -> None:
    """Upsert verdicts into the dimensions. New assets also need their sightings in ``tallies``."""
    table = warehouse.assets.rows
    verdicts = materialize(verdicts)
    sighted_assets = table.read().filter("false")
    if tallies is not None:
        tallies = materialize(tallies)
        add_placements(warehouse.assets, tallies)
        sighted_assets = dimensions.dedupe_assets(tallies)
    keys = verdicts.select(*table.keys).union(sighted_assets.select(*table.keys))
    table.upsert(dimensions.merge_verdicts(table.read(keys), verdicts, sighted_assets))


def run_extraction(
    inputs: Inputs,
    warehouse: Warehouse,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Extract assets from the pages that arrived in ``[start, end)`` and overwrite that range.

    Sightings are stored by the delivery run of their source file, as in the incremental jobs. Those
    jobs can therefore run before or after this one without creating duplicates.
    """
    tolerated_faults = () if warehouse.holds("raw_extracted_assets") else ("empty",)
    batch = validate_view_files(inputs, warehouse, tolerated=tolerated_faults).arrived(
        start, end
    )
    sightings = _extract_sightings_by_date(batch, inputs)
    with bounded_scans(warehouse.spark, SEARCHED_BYTES_PER_TASK):
        warehouse.extracted_assets.replace_arrivals(sightings, batch.runs, start, end)
    if start is None and end is None and batch.runs:
        warehouse.marks.set(_LOADED, max(batch.runs))


def load_deliveries(
    inputs: Inputs,
    warehouse: Warehouse,
    run_ts: datetime | None = None,
    recheck: bool = False,
) -> None:
    """Validate new and repaired view files, and store the sightings from the valid ones."""
    deliveries = FeedValidation(inputs, warehouse, run_ts, FAULTS, recheck).record()
    batch = deliveries.after(
        max(warehouse.marks.get(key) or 0 for key in (_LOADED, _STAGED))
    )
    if batch.runs:
        _store_sightings(_extract_sightings_by_date(batch, inputs), batch, warehouse)
        warehouse.marks.set(_LOADED, max(batch.runs))


def extract_new_pages(
    deliveries: ValidatedFiles,
    run_ts: datetime,
    then: Callable[[DataFrame], None],
    settings: Settings = DEFAULT_SETTINGS,
) -> bool:
    """Store the sightings from unstaged files and pass their aggregates to the ``then`` callback.

    Progress is tracked by file rather than by timestamp, so every page is staged once, however late
    it arrives. The watermark only advances after ``then`` returns, so an interrupted run repeats
    both steps. Returns whether there were any unstaged files.
    """
    warehouse = deliveries.warehouse
    cutoff = settings.retention.sighting_cutoff(run_ts)
    batch = deliveries.after(warehouse.marks.get(_STAGED) or 0)
    if batch.runs:
        # Reuse sightings that another job already extracted, unless some may have expired.
        last_loaded = warehouse.marks.get(_LOADED) or 0
        pending_runs = {
            run for run in batch.runs if run > last_loaded
        } | batch.runs_arriving_before(cutoff + DAY)
        if pending_runs:
            pending_batch = batch.of_runs(pending_runs)
            with temporary_folder(warehouse.spark) as scratch:
                sightings = _extract_sightings(pending_batch, cutoff, scratch)
                _store_sightings(sightings, pending_batch, warehouse, cutoff)
        then(
            extraction.aggregate_sightings(
                warehouse.extracted_assets.read_deliveries(batch.runs)
            )
        )
        warehouse.marks.set(_STAGED, max(batch.runs))
    warehouse.extracted_assets.expire(cutoff)
    return bool(batch.runs)


def _extract_sightings(
    batch: FileBatch, cutoff: datetime | None = None, scratch: str | None = None
) -> DataFrame:
    """Extract a batch's sightings, range-partitioning large batches by day into bounded tasks.

    Spark is unaware of this clustering and would sort the rows before the date-partitioned write,
    so concurrent writers are used instead. A page can have any number of assets, so that sort could
    spill no matter how few pages a task has.
    """
    views = clean_views(batch.read())
    if _estimate_task_count(batch) <= 1:
        return extraction.asset_sightings(views)
    sightings = extraction.asset_sightings(
        views, partial(_repartition_pages_evenly, batch, cutoff, scratch)
    )
    return with_concurrent_writers(sightings, OPEN_FILES_PER_TASK)


def _estimate_task_count(batch: FileBatch) -> int:
    return max(
        -(-batch.row_count // PAGES_PER_TASK), -(-batch.byte_count // BYTES_PER_TASK)
    )


def _repartition_pages_evenly(
    batch: FileBatch, cutoff: datetime | None, scratch: str | None, pages: DataFrame
) -> DataFrame:
    """Range-partition a batch's parsed pages by day and domain into evenly sized partitions.

    Each task then writes to only a few date partitions. Pages from one domain share assets and
    compress better when adjacent, so they are sorted both before and after the shuffle. Days before
    ``cutoff`` are grouped as one, matching the storage layout.

    Spark cannot split a row group, so a single task would sort and shuffle all pages of a large
    one. If a ``scratch`` directory is given, their tags are first rewritten there as smaller files.
    """
    if scratch and batch.has_row_group_over(SORTED_PAGES_PER_TASK):
        with bounded_scans(pages.sparkSession, SEARCHED_BYTES_PER_TASK):
            pages = in_short_files(
                pages, scratch, -(-batch.row_count // _estimate_task_count(batch))
            )

    min_date = lit((cutoff - DAY if cutoff else datetime.min).date().isoformat()).cast(
        "date"
    )
    day = unix_date(greatest(utc_date("ingest_ts"), min_date)).cast("long")
    day_domain_key = day * 2**20 + pmod(xxhash64("domain"), 2**20)
    # Salt the low bits so that a hot domain can be split across partitions.
    sort_key = (
        day_domain_key * 2**10 + pmod(xxhash64("view_ts", "ingest_ts"), 2**10)
    ).alias("place")

    num_partitions = max(
        _estimate_task_count(batch), pages.sparkSession.sparkContext.defaultParallelism
    )
    keys = batch.landing.read_columns(batch.run_of, ["domain", "view_ts", "ingest_ts"])
    sample = keys.sample(
        min(1.0, num_partitions * _SAMPLED_PER_TASK / batch.row_count), seed=0
    )
    # Without a generator between the two sorts, Spark would drop the first as redundant.
    sorted_pages = pages.sortWithinPartitions(sort_key).select(
        "*", with_pushdown_barrier(place=sort_key)
    )
    repartitioned = split_like(
        sorted_pages, clean_views(sample).select(sort_key), "place", num_partitions
    )
    return repartitioned.sortWithinPartitions("place").drop("place")


def _extract_sightings_by_date(batch: FileBatch, inputs: Inputs) -> DataFrame:
    """Extract sightings clustered by day. Large or date-partitioned batches need no rebalance."""
    sightings = _extract_sightings(batch)
    date_columns = ("delivery_date", "view_date")
    if _estimate_task_count(batch) > 1 or any(
        inputs.is_partitioned_by(VIEWS, name) for name in date_columns
    ):
        return sightings
    return sightings.withColumn("day", utc_date("ingest_ts")).hint("rebalance", "day")


def _store_sightings(
    sightings: DataFrame,
    batch: FileBatch,
    warehouse: Warehouse,
    cutoff: datetime | None = None,
) -> None:
    """Write a batch's sightings, first deleting any that came from older versions of its files."""
    table = warehouse.extracted_assets
    if batch.replaced:
        earlier_runs = range(min(batch.replaced.values()), max(batch.runs))
        table.withdraw(col("source_file").isin(*batch.replaced), earlier_runs)
    with bounded_scans(warehouse.spark, SEARCHED_BYTES_PER_TASK):
        table.replace_deliveries(sightings, batch.runs, cutoff)


def run_image_staging(
    tallies: DataFrame, assets: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite the queue of images awaiting a verdict."""
    warehouse.image_queue.replace(dimensions.stage_images(tallies, assets))


def run_script_staging(
    tallies: DataFrame, assets: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite the queue of scripts awaiting a verdict."""
    warehouse.script_queue.replace(dimensions.stage_scripts(tallies, assets))


@remembered_partitions()
def run_assessment(
    inputs: Inputs,
    warehouse: Warehouse,
    run_ts: datetime,
    scorer: Scorer,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Validate new view files, then run :func:`assess_new_pages`."""
    deliveries = validate_view_files(
        inputs, warehouse, require_slot_aligned(run_ts), tolerated=("empty",)
    )
    assess_new_pages(deliveries, run_ts, scorer, settings)


def assess_new_pages(
    deliveries: ValidatedFiles,
    run_ts: datetime,
    scorer: Scorer,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Queue the unassessed assets from new pages, then score the queued assets."""
    job_args = (deliveries.inputs, deliveries.warehouse, run_ts, scorer, settings)
    score_staged = partial(assessment.work_off_queue, *job_args, is_just_staged=True)
    if not queue_new_pages(deliveries, run_ts, settings, then=score_staged):
        assessment.work_off_queue(*job_args)


def queue_new_pages(
    deliveries: ValidatedFiles,
    run_ts: datetime,
    settings: Settings = DEFAULT_SETTINGS,
    then: Callable[[], object] = lambda: None,
) -> bool:
    """Extract assets from new pages, queue the unassessed ones, and upsert all their placements.

    Only the dimension rows of sighted and queued assets are processed. The ``then`` callback runs
    as soon as the queues are written. Returns whether there were any new pages.
    """
    warehouse = deliveries.warehouse
    spark = warehouse.spark
    table = warehouse.assets.rows

    def write_queues(tallies: DataFrame) -> None:
        joined = table.beside_stored(dimensions.first_sightings(tallies))
        known_assets = materialize(
            joined.filter("stored IS NOT NULL").select(
                *ASSET_KEY, "stored.*", "sighted_ts"
            )
        )
        warehouse.ranked_queue.clear()
        run_concurrently(
            spark,
            lambda: run_image_staging(tallies, known_assets, warehouse),
            lambda: run_script_staging(tallies, known_assets, warehouse),
            lambda: table.upsert(dimensions.backdate_first_seen(known_assets)),
        )
        then()

    def stage_assets(new_sighting_counts: DataFrame) -> None:
        tallies, _ = run_concurrently(
            spark,
            lambda: assessment.with_backlog_tallies(new_sighting_counts, warehouse),
            lambda: open_dimensions(deliveries.inputs, warehouse, run_ts, settings),
        )
        run_concurrently(
            spark,
            lambda: write_queues(tallies),
            lambda: add_placements(warehouse.assets, tallies.filter("sightings > 0")),
        )

    has_new_pages = extract_new_pages(deliveries, run_ts, stage_assets, settings)
    if not has_new_pages:
        open_dimensions(deliveries.inputs, warehouse, run_ts, settings)
    return has_new_pages


def run_verdict_merge(
    inputs: Inputs,
    tallies: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Merge sightings and an external model's verdicts up to ``run_ts`` into the dimensions.

    Invalid verdict files are quarantined, and merged once they have been repaired.
    """
    external_verdicts = read_valid_verdicts(inputs, warehouse, run_ts)
    verdicts = dimensions.latest_verdicts(
        external_verdicts.filter(col("assessed_ts") <= timestamp_lit(run_ts))
    )
    open_dimensions(inputs, warehouse, run_ts, settings)
    upsert_verdicts(warehouse, verdicts, tallies)


def run_reassessment_queue(
    assets: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Overwrite the queue of stale assets. Their verdicts remain in effect until superseded."""
    stale_assets = dimensions.reassessment_queue(
        assets, run_ts, settings.verdict_max_age
    )
    warehouse.reassessment_queue.replace(stale_assets)


def run_reassessment(
    inputs: Inputs,
    warehouse: Warehouse,
    run_ts: datetime,
    scorer: Scorer,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Rescore assets with a stale verdict. If scoring fails, an asset keeps its current verdict."""
    is_stale = dimensions.is_stale(
        require_slot_aligned(run_ts), settings.verdict_max_age
    )
    open_dimensions(inputs, warehouse, run_ts, settings)
    pending = assessment.filter_unattempted_assets(
        read_stored_assets(warehouse).filter(is_stale), "stale", warehouse, run_ts
    )
    verdicts = assessment.score_and_log_attempts(
        pending, "stale", warehouse, run_ts, scorer, settings
    )
    upsert_verdicts(warehouse, verdicts)


def run_queue_ranking(
    inputs: Inputs, tallies: DataFrame, assets: DataFrame, warehouse: Warehouse
) -> None:
    """Rank the queued assets by assessment priority and overwrite the ranked queue."""
    lookalike_domains = lookalikes.lookalike_domains(
        clean_views(inputs.read(VIEWS)), inputs.read(BRANDS)
    )
    warehouse.ranked_queue.replace(
        lookalikes.prioritize_queue(tallies, assets, lookalike_domains)
    )
