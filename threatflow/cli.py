"""Command-line interface for running batch jobs, streams and reports from a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from threatflow.config import DEFAULT_SETTINGS, Settings
from threatflow.functions.timegrid import as_utc
from threatflow.operators import extraction
from threatflow.operators.dimensions import KINDS, Scorer
from threatflow.plans import (
    assessment,
    assets,
    audit,
    blocking,
    content,
    cycle,
    intake,
    learning,
    maintenance,
    traffic,
)
from threatflow.queries.catalog import all_queries
from threatflow.queries.common import Dataset
from threatflow.session import build_session, materialize
from threatflow.sources.inputs import SMS, VERDICTS, VIEWS
from threatflow.sources.landing import FAULTS, SOUND
from threatflow.sources.warehouse import Warehouse
from threatflow.streaming import assets as asset_streams
from threatflow.streaming import sms as sms_streams
from threatflow.streaming import traffic as traffic_streams
from threatflow.streaming.deliveries import watch_deliveries
from threatflow.streaming.feeds import ValidatedFeed

VALIDATED_STREAMS = (
    "views",
    "anomalies",
    "new-assets",
    "domain-signals",
    "sms",
    "lure-visits",
)
STREAMS = ("deliveries", "verdict-deliveries", *VALIDATED_STREAMS)


def _parse_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _resolve_location(text: str) -> str:
    return text if ":" in text else str(Path(text).resolve())


OPTIONS = {
    "--input": {
        "type": _resolve_location,
        "required": True,
        "help": "input folder, or catalog:DATABASE",
    },
    "--warehouse": {
        "type": _resolve_location,
        "required": True,
        "help": "folder of the stored tables",
    },
    "--run-ts": {
        "type": _parse_time,
        "required": True,
        "help": "logical run time, UTC if without zone",
    },
    "--first": {
        "type": _parse_time,
        "required": True,
        "help": "first five-minute slot",
    },
    "--last": {
        "type": _parse_time,
        "required": True,
        "help": "last five-minute slot, included",
    },
    "--start": {"type": _parse_time, "help": "start of the range; open if left out"},
    "--end": {
        "type": _parse_time,
        "help": "end of the range, excluded; open if left out",
    },
    "--scorer": {"help": "a scorer of your own, as module:name"},
    "--models": {
        "type": _resolve_location,
        "help": "score with the models that 'train' saved here",
    },
    "--output": {
        "type": _resolve_location,
        "required": True,
        "help": "a folder that does not exist yet",
    },
    "--every": {
        "type": int,
        "help": "seconds between batches; if left out, stop when caught up",
    },
    "--checked": {
        "action": "store_true",
        "help": "read only the files that were found sound",
    },
    "--as-of": {"type": _parse_time, "help": "run time, for the queries that have one"},
    "stream": {"choices": STREAMS},
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "QUERY",
        "help": "%(choices)s",
    },
}


@dataclass
class CommandContext:
    """Parsed options for a command, with lazy access to its inputs, warehouse and scorer."""

    spark: SparkSession
    options: argparse.Namespace
    settings: Settings

    @cached_property
    def inputs(self) -> Dataset:
        return Dataset(self.spark, self.options.input)

    @cached_property
    def warehouse(self) -> Warehouse:
        options = self.options
        return Warehouse(
            self.spark, options.warehouse, options.database, options.key_buckets
        )

    @property
    def ts(self) -> datetime:
        return self.options.run_ts

    def scorer(self) -> Scorer:
        if bool(self.options.scorer) == bool(self.options.models):
            raise SystemExit("give either --scorer or --models")
        if self.options.scorer:
            return pkgutil.resolve_name(self.options.scorer)
        return learning.load_scorer(self.options.models)

    def open_dimensions(self) -> None:
        run_ts = getattr(self.options, "run_ts", None)
        assets.open_dimensions(self.inputs, self.warehouse, run_ts, self.settings)

    def assets(self, keys: DataFrame | None = None) -> DataFrame:
        self.open_dimensions()
        return self.warehouse.assets.read(keys)

    def listings(self) -> DataFrame:
        self.open_dimensions()
        return assets.read_suspicious_listings(self.warehouse)

    def tallies(self) -> DataFrame:
        """Aggregate the stored sightings ingested between ``--start`` and ``--end``."""
        sightings_df = self.warehouse.extracted_assets.read(
            self.options.start, self.options.end
        )
        return extraction.aggregate_sightings(sightings_df)


CommandHandler = Callable[[CommandContext], None]
COMMANDS: dict[str, tuple[CommandHandler, Sequence[str]]] = {}
_TABLE_OPTIONS = ("--input", "--warehouse")
_RANGE_OPTIONS = ("--start", "--end")


def register_command(
    name: str, *options: str
) -> Callable[[CommandHandler], CommandHandler]:
    def decorator(handler: CommandHandler) -> CommandHandler:
        COMMANDS[name] = (handler, options)
        return handler

    return decorator


@register_command("cycle", *_TABLE_OPTIONS, "--run-ts", "--scorer", "--models")
def _run_cycle(run: CommandContext) -> None:
    """Run the full five-minute cycle, from raw views and messages to blocking decisions."""
    cycle.run_cycle(run.inputs, run.warehouse, run.ts, run.scorer(), run.settings)


@register_command("check-inputs", "--input", "--run-ts")
def _validate_inputs(run: CommandContext) -> None:
    """Validate the raw tables and their files, print a report, and fail if any check fails."""
    invalid_files_df = maintenance.check_input_files(run.inputs).where(
        f"outcome NOT IN ('{SOUND}', 'empty')"
    )
    if not invalid_files_df.isEmpty():
        invalid_files_df.show(truncate=False)
        raise SystemExit("the inputs are not ready")
    report = maintenance.check_inputs(run.inputs, run.ts, run.settings).toPandas()
    print(report.to_string(index=False))
    if not report["passed"].all():
        raise SystemExit("the inputs are not ready")


@register_command("load", *_TABLE_OPTIONS, "--run-ts")
def _load_views(run: CommandContext) -> None:
    """Validate new and repaired view files, quarantine invalid ones, and extract the rest."""
    assets.load_deliveries(run.inputs, run.warehouse, run.ts)


@register_command("recheck", *_TABLE_OPTIONS)
def _revalidate_files(run: CommandContext) -> None:
    """Like load, but scan all directories and revalidate the quarantined files of every feed."""
    assets.load_deliveries(run.inputs, run.warehouse, recheck=True)
    validate_feed = partial(
        intake.FeedValidation, run.inputs, run.warehouse, None, FAULTS, recheck=True
    )
    validate_feed(table=SMS).record()
    if run.warehouse.holds("delivered_verdict_files"):
        validate_feed(table=VERDICTS).record()


@register_command("clean-views", *_TABLE_OPTIONS, *_RANGE_OPTIONS)
def _clean_views(run: CommandContext) -> None:
    """Load raw views into the clean table and quarantine invalid rows."""
    traffic.load_clean_views(
        run.inputs, run.warehouse, run.options.start, run.options.end
    )


@register_command("views-5min", *_TABLE_OPTIONS, "--run-ts")
def _refresh_view_buckets(run: CommandContext) -> None:
    """Recompute the five-minute buckets in the trailing window."""
    traffic.run_views_5min(run.inputs, run.warehouse, run.ts, run.settings)


@register_command("user-sketches", *_TABLE_OPTIONS, *_RANGE_OPTIONS)
def _rebuild_user_sketches(run: CommandContext) -> None:
    """Rebuild the mergeable user sketches for each bucket."""
    time_range = (run.options.start, run.options.end)
    raw_views = intake.validate_view_files(run.inputs, run.warehouse).covering(
        *time_range
    )
    traffic.store_user_sketches(raw_views, run.warehouse, *time_range)


@register_command("daily-profile", "--warehouse", "--run-ts")
def _build_daily_profile(run: CommandContext) -> None:
    """Build and store the previous day's traffic profile from the stored buckets."""
    traffic.run_daily_profile(run.warehouse, run.ts, run.settings)


@register_command("traffic", *_TABLE_OPTIONS, "--run-ts")
def _run_traffic(run: CommandContext) -> None:
    """Refresh the buckets and the profile, and detect traffic anomalies for the run."""
    traffic.run_traffic_anomaly(run.inputs, run.warehouse, run.ts, run.settings)


@register_command("backfill", *_TABLE_OPTIONS, "--first", "--last")
def _backfill(run: CommandContext) -> None:
    """Recompute all traffic runs in a range."""
    slot_range = (run.options.first, run.options.last)
    traffic.backfill_traffic(run.inputs, run.warehouse, *slot_range, run.settings)


@register_command("catch-up", *_TABLE_OPTIONS, "--first", "--last")
def _catch_up(run: CommandContext) -> None:
    """Compute the missed or failed traffic runs in a range."""
    slot_range = (run.options.first, run.options.last)
    traffic.catch_up_traffic(run.inputs, run.warehouse, *slot_range, run.settings)


@register_command("repair-profile", *_TABLE_OPTIONS, *_RANGE_OPTIONS)
def _repair_profile(run: CommandContext) -> None:
    """Merge late-arriving views into the stored profile for a midnight-aligned range."""
    traffic.repair_profile(
        run.inputs, run.warehouse, run.options.start, run.options.end
    )


@register_command("extract", *_TABLE_OPTIONS, *_RANGE_OPTIONS)
def _extract_assets(run: CommandContext) -> None:
    """Extract assets from the pages ingested in a range, overwriting any stored results."""
    assets.run_extraction(run.inputs, run.warehouse, run.options.start, run.options.end)


@register_command("stage", *_TABLE_OPTIONS, "--run-ts", *_RANGE_OPTIONS)
def _stage_queues(run: CommandContext) -> None:
    """Write the queues of new and stale assets, and their ranking, for an external model."""
    sighting_stats_df = assessment.with_backlog_tallies(run.tallies(), run.warehouse)
    known_assets_df = materialize(
        run.assets(sighting_stats_df.select("asset_id", "kind")).drop("domains")
    )
    assets.run_image_staging(sighting_stats_df, known_assets_df, run.warehouse)
    assets.run_script_staging(sighting_stats_df, known_assets_df, run.warehouse)
    assets.run_queue_ranking(
        run.inputs, sighting_stats_df, known_assets_df, run.warehouse
    )
    assets.run_reassessment_queue(run.assets(), run.warehouse, run.ts, run.settings)


@register_command("score-queue", *_TABLE_OPTIONS, "--run-ts", "--scorer", "--models")
def _score_queue(run: CommandContext) -> None:
    """Score the top-ranked queued assets, up to the scoring capacity, and publish the signals."""
    cycle.run_priority_assessment(
        run.inputs, run.warehouse, run.ts, run.scorer(), run.settings
    )


@register_command("assess", *_TABLE_OPTIONS, "--run-ts", "--scorer", "--models")
def _assess_assets(run: CommandContext) -> None:
    """Extract assets from new pages, score the unassessed ones and update the dimensions."""
    assets.run_assessment(run.inputs, run.warehouse, run.ts, run.scorer(), run.settings)


@register_command("reassess", *_TABLE_OPTIONS, "--run-ts", "--scorer", "--models")
def _reassess_stale_assets(run: CommandContext) -> None:
    """Rescore assets with a stale verdict."""
    assets.run_reassessment(
        run.inputs, run.warehouse, run.ts, run.scorer(), run.settings
    )


@register_command("merge-verdicts", *_TABLE_OPTIONS, "--run-ts", *_RANGE_OPTIONS)
def _merge_verdicts(run: CommandContext) -> None:
    """Merge an external model's verdicts and the stored sightings into the dimensions."""
    assets.run_verdict_merge(
        run.inputs, run.tallies(), run.warehouse, run.ts, run.settings
    )


@register_command("fetch", *_TABLE_OPTIONS, "--run-ts", *_RANGE_OPTIONS)
def _fetch_assets(run: CommandContext) -> None:
    """Download the content of queued and stale asset URLs."""
    content.run_content_fetch(
        run.tallies(), run.assets(), run.warehouse, run.ts, run.settings
    )


@register_command("assess-images", *_TABLE_OPTIONS, "--run-ts", *_RANGE_OPTIONS)
def _assess_images(run: CommandContext) -> None:
    """Assess queued images by their fetched bytes and visual content."""
    sighting_stats_df = run.tallies()
    content.run_image_content_assessment(
        run.inputs, sighting_stats_df, run.warehouse, run.ts, run.settings
    )


@register_command("reassess-swaps", *_TABLE_OPTIONS, "--run-ts", "--scorer", "--models")
def _reassess_changed_assets(run: CommandContext) -> None:
    """Rescore assets whose content changed. The scorer receives the parts of each payload."""
    content.run_swap_reassessment(
        run.inputs, run.warehouse, run.ts, run.scorer(), run.settings
    )


@register_command("signals", *_TABLE_OPTIONS, "--run-ts")
def _snapshot_signals(run: CommandContext) -> None:
    """Store a new snapshot of the suspect domains' signals."""
    blocking.run_domain_signals(run.listings(), run.warehouse, run.ts, run.settings)


@register_command("block-domains", "--warehouse", "--run-ts")
def _block_domains(run: CommandContext) -> None:
    """Store the image and script blocks from the latest signals, and publish the blocklist."""
    blocking.run_block_by_image(run.warehouse, run.ts, run.settings)
    blocking.run_block_by_script(run.warehouse, run.ts, run.settings)
    signals_df = blocking.read_latest_signals(run.warehouse, run.ts)
    blocking.publish_blocklist(signals_df, run.warehouse, run.settings)


@register_command("block-sms", *_TABLE_OPTIONS, "--run-ts")
def _block_sms(run: CommandContext) -> None:
    """Store blocking decisions for recent SMS messages, based on the latest signals."""
    validated_files = intake.validate_message_files(
        run.inputs, run.warehouse, run.ts
    ).record()
    sms = validated_files.covering(run.ts - run.settings.sms_lookback, run.ts)
    blocking.run_sms_blocking(sms, run.warehouse, run.ts, run.settings)


@register_command("history", "--warehouse", "--run-ts")
def _update_history(run: CommandContext) -> None:
    """Merge the cycle's decisions as of midnight on the run date into the domain history."""
    maintenance.record_history(run.warehouse, run.ts)


@register_command("ledger", *_TABLE_OPTIONS, "--run-ts", *_RANGE_OPTIONS)
def _build_ledger(run: CommandContext) -> None:
    """Record when each asset became known on each domain and when it was evidence for a block."""
    audit.run_evidence_ledger(
        run.inputs, run.tallies(), run.warehouse, run.ts, run.settings
    )


@register_command("replay", *_TABLE_OPTIONS, "--run-ts", "--output")
def _replay(run: CommandContext) -> None:
    """Write a point-in-time reconstruction of the suspect domains as Parquet."""
    audit.replay_signals(run.inputs, run.warehouse, [run.ts]).write.parquet(
        run.options.output
    )


@register_command("retention", "--warehouse", "--run-ts")
def _apply_retention(run: CommandContext) -> None:
    """Apply the retention policy to the warehouse tables and report what was removed."""
    cutoffs = maintenance.get_retention_cutoffs(run.warehouse, run.ts, run.settings)
    maintenance.apply_retention(cutoffs).show(truncate=False)


@register_command("train", "--input", "--output")
def _train_models(run: CommandContext) -> None:
    """Train and save the image, script and domain name models."""
    dataset = run.inputs
    model_dir = run.options.output
    for kind in KINDS:
        learning.train_asset_model(
            kind, dataset.assets(), dataset.queue(), dataset.findings(), model_dir
        )
    learning.train_domain_name_model(dataset.assets(), dataset.views(), model_dir)


@register_command("stream", "stream", *_TABLE_OPTIONS, "--every", "--checked")
def _run_stream(run: CommandContext) -> None:
    """Run a streaming job on files as they arrive in the input directory."""
    open_feed = run.inputs.stream
    warehouse = run.warehouse
    if run.options.checked:
        if run.options.stream not in VALIDATED_STREAMS:
            raise SystemExit(
                f"--checked is for the streams {', '.join(VALIDATED_STREAMS)}"
            )
        open_feed = partial(ValidatedFeed, run.inputs, warehouse)
    trigger_kwargs = {
        "every": timedelta(seconds=run.options.every) if run.options.every else None
    }
    stream_kwargs = {"settings": run.settings, **trigger_kwargs}
    match run.options.stream:
        case "deliveries":
            query = watch_deliveries(run.inputs, warehouse, **trigger_kwargs)
        case "verdict-deliveries":
            query = watch_deliveries(
                run.inputs, warehouse, tables=[VERDICTS], **trigger_kwargs
            )
        case "views":
            query = traffic_streams.stream_views_5min(
                open_feed(VIEWS), warehouse, **stream_kwargs
            )
        case "anomalies":
            query = traffic_streams.stream_traffic_anomaly(
                open_feed(VIEWS), warehouse, **stream_kwargs
            )
        case "new-assets":
            query = asset_streams.stream_new_assets(
                open_feed(VIEWS), run.assets, warehouse, **trigger_kwargs
            )
        case "domain-signals":
            verdicts = open_feed(VERDICTS)
            query = asset_streams.stream_domain_signals(
                verdicts, run.assets, warehouse, **trigger_kwargs
            )
        case "sms":
            query = sms_streams.stream_sms_blocking(
                open_feed(SMS), warehouse, **stream_kwargs
            )
        case "lure-visits":
            sources = (
                open_feed(SMS),
                open_feed(VIEWS),
                warehouse.signals.snapshot_as_of,
            )
            query = sms_streams.stream_lure_visits(*sources, warehouse, **stream_kwargs)
    query.awaitTermination()


@register_command("close-slots", "--warehouse", "--first", "--last")
def _close_slots(run: CommandContext) -> None:
    """Finalize the anomaly stream's remaining slots after its feed has ended."""
    traffic_streams.close_slots(
        run.warehouse, run.options.first, run.options.last, run.settings
    )


@register_command("query", "query", "--input", "--output", "--as-of")
def _run_query(run: CommandContext) -> None:
    """Write the result of a named query as Parquet. Queries use the default settings."""
    query = all_queries()[run.options.query]
    as_of_kwargs = {"run_ts": run.options.as_of} if run.options.as_of else {}
    if as_of_kwargs and "run_ts" not in inspect.signature(query).parameters:
        raise SystemExit(f"{run.options.query} covers all times and takes no --as-of")
    query(run.spark, run.options.input, **as_of_kwargs).write.parquet(
        run.options.output
    )


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="threatflow", description=__doc__)
    parser.add_argument(
        "--settings", type=Path, help="TOML file of thresholds and periods"
    )
    parser.add_argument("--database", help="the warehouse's name in the catalog")
    parser.add_argument(
        "--key-buckets", type=int, help="buckets of a new warehouse's dimensions"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("threatflow").setLevel(logging.INFO)
    settings = (
        Settings.from_toml(options.settings.read_text())
        if options.settings
        else DEFAULT_SETTINGS
    )
    options.action(
        CommandContext(
            SparkSession.getActiveSession() or build_session(), options, settings
        )
    )
