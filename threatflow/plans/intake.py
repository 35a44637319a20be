"""File ingestion: each delivered file is validated once, and only valid files reach the jobs.

Each validation adds a row to the feed's file log, with the file's event hours and arrival range.
Jobs query that log to open only the files they need. An invalid file stays quarantined until it is
replaced, and is then ingested like a new file.

A run lists only a feed's newest date folder and any new or modified ones, so its cost does not grow
with history and late files in old folders are still found. If the storage cannot report folder
changes, a run lists the last two folders plus one older folder, chosen round-robin.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from threatflow.functions.timegrid import (
    DAY,
    EPOCH,
    HOUR,
    as_utc,
    from_micros,
    timestamp_lit,
    period_index,
    to_slot_index,
)
from threatflow.session import create_local_df
from threatflow.sources import schemas
from threatflow.sources.inputs import SMS, VERDICTS, VIEWS, InputError, Inputs
from threatflow.sources.landing import SOUND, UNDATED, LandingTable
from threatflow.sources.tables import (
    OverwriteTable,
    AppendOnlyTable,
    RunNotificationTable,
)
from threatflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The file log is partitioned into blocks of this many runs, so jobs can scan only its newest rows.
_RUNS_PER_BLOCK = 100
_REPAIRED = "repaired_hour"
_NEW_FILES = "source_file string, delivery_date date, stamp string, is_repair boolean, replaces int"


class _FeedConfig(NamedTuple):
    """A feed's timestamp columns and the names of its metadata tables in the warehouse."""

    event_time: str
    arrival_time: str
    log: str
    quarantine: str
    folders: str
    notices: str


_FEEDS = {
    VIEWS: _FeedConfig(
        *("view_ts", "ingest_ts"),
        *("delivered_files", "quarantined_files", "listed_folders"),
        "recent_checks",
    ),
    SMS: _FeedConfig(
        *("received_ts", "received_ts"),
        *("delivered_sms_files", "quarantined_sms_files", "listed_sms_folders"),
        "recent_sms_checks",
    ),
    VERDICTS: _FeedConfig(
        *("assessed_ts", "assessed_ts"),
        *(
            "delivered_verdict_files",
            "quarantined_verdict_files",
            "listed_verdict_folders",
        ),
        "recent_verdict_checks",
    ),
}


@dataclass(frozen=True)
class FileBatch:
    """A batch of valid files.

    Attributes:
        run_of: the number of the run that ingested each file.
        replaced: for files previously loaded with different contents, the earlier run's number.
        first_arrivals: the earliest arrival time in each file that has one.
        sizes: the row count and byte size of each file.
    """

    landing: LandingTable
    run_of: dict[str, int]
    replaced: dict[str, int]
    first_arrivals: dict[str, datetime]
    sizes: dict[str, tuple[int, int]]

    @property
    def row_count(self) -> int:
        return sum(self.sizes[file][0] for file in self.run_of)

    @property
    def byte_count(self) -> int:
        return sum(self.sizes[file][1] for file in self.run_of)

    @property
    def runs(self) -> set[int]:
        return set(self.run_of.values())

    def has_row_group_over(self, rows: int) -> bool:
        """Return whether any row group exceeds ``rows`` rows. Smaller files are not opened."""
        large_files = (file for file in self.run_of if self.sizes[file][0] > rows)
        return any(self.landing.largest_row_group(file) > rows for file in large_files)

    def runs_arriving_before(self, cutoff: datetime) -> set[int]:
        early_files = {
            file for file, arrival in self.first_arrivals.items() if arrival < cutoff
        }
        return {run for file, run in self.run_of.items() if file in early_files}

    def of_runs(self, run_numbers: Collection[int]) -> FileBatch:
        run_of = {file: run for file, run in self.run_of.items() if run in run_numbers}
        replaced = {file: run for file, run in self.replaced.items() if file in run_of}
        return replace(self, run_of=run_of, replaced=replaced)

    def read(self) -> DataFrame:
        """Read the raw rows with their ``source_file`` and its run number as ``delivery``."""
        raw_df = self.landing.read(self.run_of)
        if len(self.runs) <= 1:
            return raw_df.withColumn("delivery", lit(max(self.runs, default=0)))
        # Safe to broadcast: the query plan already holds the same file list.
        schema = "source_file string, delivery int"
        file_runs = create_local_df(raw_df.sparkSession, schema, self.run_of.items())
        return raw_df.join(broadcast(file_runs), "source_file")


@dataclass(frozen=True)
class ValidatedFiles:
    """A feed's valid files, as recorded by a validation such as :func:`validate_view_files`."""

    inputs: Inputs
    landing: LandingTable
    warehouse: Warehouse
    checks: AppendOnlyTable
    quarantined: frozenset[str]

    def covering(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the raw rows of the files with events in any hour overlapping ``[start, end)``."""
        condition = lit(True)
        if start or end:
            min_hour = _to_epoch_hour(start or datetime.min)
            max_hour = _to_epoch_hour((end or datetime.max) - datetime.resolution)
            condition = expr(
                f"exists(event_hours, hour -> hour BETWEEN {min_hour} AND {max_hour})"
            )
        if start:
            condition &= may_have_events_from(start)
        return self.landing.read(self._batch(condition).run_of)

    def arrived(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> FileBatch:
        """Return the files that may contain rows that arrived in ``[start, end)``."""
        condition = (
            col("last_arrival_ts") >= timestamp_lit(start) if start else lit(True)
        )
        return self._batch(
            condition & (col("first_arrival_ts") < timestamp_lit(end) if end else True)
        )

    def after(self, run_no: int) -> FileBatch:
        """Return the files ingested after run ``run_no``."""
        return self._batch(is_after_run(run_no))

    def last_run(self, start: datetime) -> int:
        """Return the last run that checked a file that may have events from ``start`` on, or 0."""
        checks = self.checks.read().filter(may_have_events_from(start))
        return checks.agg(F.max("run_no")).first()[0] or 0

    def first_change(self, run_no: int, start: datetime) -> datetime | None:
        """Return the earliest event hour, from ``start`` on, affected by a file change.

        A change is a file that was added, modified or removed after run ``run_no``.
        """
        hours_expr = f"filter(event_hours, hour -> hour >= {_to_epoch_hour(start)})"
        checks = (
            self.checks.read()
            .filter(may_have_events_from(start) | is_after_run(run_no))
            .selectExpr(
                "source_file", "run_no", "outcome", f"array_min({hours_expr}) AS hour"
            )
            .collect()
        )
        loaded = [
            check
            for check in checks
            if check.outcome == SOUND and check.hour is not None
        ]
        checked_since = _names([check for check in checks if check.run_no > run_no])
        unchanged = self.landing.existing(
            _names(loaded) - checked_since - self.quarantined
        )
        changed_hours = [
            check.hour for check in loaded if check.source_file not in unchanged
        ]
        return EPOCH + min(changed_hours) * HOUR if changed_hours else None

    def _batch(self, condition: Column) -> FileBatch:
        valid_df = self.checks.read().filter(condition & (col("outcome") == SOUND))
        exprs = [
            "run_no",
            "source_file",
            "replaces",
            "unix_micros(first_arrival_ts) AS micros",
        ]
        exprs += [
            "loaded_rows",
            "try_cast(split_part(stamp, ' ', 1) AS bigint) AS bytes",
        ]
        checks = sorted(
            valid_df.selectExpr(*exprs).collect(), key=lambda check: check.run_no
        )
        files = self.landing.existing(
            {check.source_file for check in checks} - self.quarantined
        )
        checks = [check for check in checks if check.source_file in files]
        return FileBatch(
            self.landing,
            {check.source_file: check.run_no for check in checks},
            {
                check.source_file: check.replaces
                for check in reversed(checks)
                if check.replaces
            },
            {
                c.source_file: from_micros(c.micros)
                for c in checks
                if c.micros is not None
            },
            {
                check.source_file: (check.loaded_rows, check.bytes or 0)
                for check in checks
            },
        )


class FeedValidation:
    """Validation of a feed's new and modified files. Nothing is written until :meth:`record`.

    Args:
        run_ts: the logical run time. If omitted, all folders are listed.
        tolerated: the failure outcomes to allow when the feed has no valid file at all.
            In that case, any other outcome raises an ``InputError``.
        recheck: revalidate quarantined files even if unchanged, e.g. after a storage outage.
    """

    def __init__(
        self,
        inputs: Inputs,
        warehouse: Warehouse,
        run_ts: datetime | None = None,
        tolerated: Collection[str] = (),
        recheck: bool = False,
        table: str = VIEWS,
    ) -> None:
        self._inputs = inputs
        self._warehouse = warehouse
        self._table = table
        self._feed = _FEEDS[table]
        self._landing = LandingTable(inputs, table)
        known_days = self._log.partitions() if warehouse.holds(self._feed.log) else []
        self._folder_stamps = dict(self._stored(self._feed.folders))
        self._held = self._stored(self._feed.quarantine)
        self._waiting = [
            row
            for row in self._held
            if not recheck and self._landing.stamp_of(row.source_file) == row.stamp
        ]
        changed = _names(self._held) - _names(self._waiting)
        self._days = self._due_days(known_days, run_ts) | set(
            map(self._landing.date_of, changed)
        )

        self._earlier = create_local_df(
            inputs.spark, schemas.to_ddl(schemas.DELIVERED_FILES), []
        )
        if known_days:
            self._earlier = self._log.read().filter(
                col("delivery_date").isin(self._days)
            )
        self._new = self._new_files(recheck)
        self._faulty = []
        if self._new:
            self._findings = self._inspected()
            invalid_df = self._findings.filter(col("outcome") != SOUND)
            self._faulty = invalid_df.select(*schemas.INVALID_FILES).collect()
        self._refuse_unless_usable(tolerated)

    def record(self) -> ValidatedFiles:
        """Log the validation results and update the quarantine.

        After a crash, unlogged files are validated again. A file is quarantined before its result
        is logged, and is released only after its new result is logged.
        """
        invalid = _names(self._faulty)
        quarantined = _names(self._waiting + self._faulty)
        if invalid:
            retained = [row for row in self._held if row.source_file not in invalid]
            self._store(
                self._feed.quarantine, schemas.INVALID_FILES, retained + self._faulty
            )
        if self._table == VIEWS and any(file.is_repair for file in self._new):
            self._note_repairs()
        if self._new:
            self._log_checks()
        # Notify even without new files: the last run may have crashed before its notification.
        if run_no := self._warehouse.marks.get(self._feed.log):
            notice_table = get_check_notice_table(self._warehouse, self._table)
            notice_table.post(run_no, (run_no, len(self._new) or None))
        if _names(self._held) - quarantined:
            self._store(
                self._feed.quarantine,
                schemas.INVALID_FILES,
                self._waiting + self._faulty,
            )
        folder_mtimes = self._folder_stamps | self._landing.folder_stamps(self._days)
        if folder_mtimes != self._folder_stamps:
            self._store(
                self._feed.folders, schemas.LISTED_FOLDERS, folder_mtimes.items()
            )
        for row in self._faulty:
            log.warning(
                "%s is quarantined as %s: %s", row.source_file, row.outcome, row.cause
            )
        return ValidatedFiles(
            self._inputs, self._landing, self._warehouse, self._log, quarantined
        )

    @property
    def _log(self) -> AppendOnlyTable:
        return get_file_log_table(self._warehouse, self._table)

    def _stored(self, name: str) -> list[Row]:
        table_exists = self._warehouse.holds(name)
        return getattr(self._warehouse, name).read().collect() if table_exists else []

    def _store(
        self, name: str, columns: schemas.Columns, rows: Collection[tuple]
    ) -> None:
        table: OverwriteTable = getattr(self._warehouse, name)
        table.replace(
            create_local_df(table.spark, schemas.to_ddl(columns), rows).coalesce(1)
        )

    def _due_days(self, known_days: list[date], run_ts: datetime | None) -> set[date]:
        folders = self._landing.folders
        if run_ts is None:
            return set(folders)
        # A future-dated folder must not cause the current folders to be treated as closed.
        newest = max(
            (day for day in known_days if day <= as_utc(run_ts).date()), default=UNDATED
        )
        mtimes = {day: ms for day, ms in self._folder_stamps.items() if day in folders}
        unchanged = {
            day for day, ms in mtimes.items() if ms and ms == folders[day].changed_ms
        }
        closed = sorted(
            day for day, ms in mtimes.items() if not ms and day < newest - DAY
        )
        round_robin = {closed[to_slot_index(run_ts) % len(closed)]} if closed else set()
        return folders.keys() - (unchanged - {newest}) - set(closed) | round_robin

    def _new_files(self, recheck: bool) -> list[Row]:
        """Return the listed files that are new, modified or due for a recheck."""
        listing = self._landing.listing(self._days)
        history = self._earlier.groupBy("source_file").agg(
            max_by(struct("stamp", "outcome"), "run_no").alias("last"),
            F.max(when(col("outcome") == SOUND, col("run_no"))).alias("replaces"),
        )
        needs_recheck = lit(recheck) & (col("last.outcome") != SOUND)
        return (
            listing.join(history, "source_file", "left")
            .filter(expr("stamp IS DISTINCT FROM last.stamp") | needs_recheck)
            .selectExpr(*listing.columns, "last IS NOT NULL AS is_repair", "replaces")
            .collect()
        )

    def _inspected(self) -> DataFrame:
        results = self._landing.inspect(
            _names(self._new),
            collect_set(period_index(self._feed.event_time, HOUR)).alias("event_hours"),
            F.min(self._feed.arrival_time).alias("first_arrival_ts"),
            F.max(self._feed.arrival_time).alias("last_arrival_ts"),
        )
        return results.join(
            create_local_df(self._inputs.spark, _NEW_FILES, self._new), "source_file"
        )

    def _refuse_unless_usable(self, tolerated: Collection[str]) -> None:
        invalid = self._waiting + self._faulty
        failures = {(row.outcome, row.cause) for row in invalid} or {
            ("empty", "has no rows")
        }
        causes = sorted(
            cause for outcome, cause in failures if outcome not in tolerated
        )
        if causes and not self._landing.has_files_besides(_names(invalid)):
            raise InputError(f"no file of {self._table} is sound: {'; '.join(causes)}")

    def _note_repairs(self) -> None:
        """Record the earliest arrival hour across the old and new versions of repaired files."""
        repaired = self._findings.filter("is_repair")
        marks = self._warehouse.marks
        previous = self._earlier.join(repaired, "source_file", "left_semi")
        arrivals = repaired.select("first_arrival_ts").union(
            previous.select("first_arrival_ts")
        )
        earliest = arrivals.agg(F.min(period_index("first_arrival_ts", HOUR))).first()[
            0
        ]
        if pending_hours := {earliest, marks.get(_REPAIRED)} - {None}:
            marks.set(_REPAIRED, max(min(pending_hours), 0))

    def _log_checks(self) -> None:
        # Reserve the run number first, so files left unlogged by a crash get a later one.
        run_no = (self._warehouse.marks.get(self._feed.log) or 0) + 1
        self._warehouse.marks.set(self._feed.log, run_no)
        has_future_events = (
            "array_max(event_hours) >= (unix_date(delivery_date) + 2) * 24"
        )
        self._log.append(
            self._findings.selectExpr(
                "*",
                f"{run_no} AS run_no",
                f"{run_no // _RUNS_PER_BLOCK} AS run_block",
                f"if(outcome = '{SOUND}', row_count, 0) AS loaded_rows",
                f"if({has_future_events}, 1, 0) AS is_ahead",
            )
        )


def validate_view_files(
    inputs: Inputs,
    warehouse: Warehouse,
    run_ts: datetime | None = None,
    tolerated: Collection[str] = (),
) -> ValidatedFiles:
    """Run and record a :class:`FeedValidation` of the view files."""
    return FeedValidation(inputs, warehouse, run_ts, tolerated).record()


def validate_message_files(
    inputs: Inputs, warehouse: Warehouse, run_ts: datetime
) -> FeedValidation:
    """Return an unrecorded :class:`FeedValidation` of the SMS feed, which may be empty."""
    return FeedValidation(inputs, warehouse, run_ts, tolerated=["empty"], table=SMS)


def read_valid_verdicts(
    inputs: Inputs, warehouse: Warehouse, run_ts: datetime
) -> DataFrame:
    """Validate an external model's new verdict files, and read all valid files.

    A verdict without a flag clears its asset, so a file missing that column would unblock assets.
    """
    validation = FeedValidation(
        inputs, warehouse, run_ts, tolerated=["empty"], table=VERDICTS
    )
    return validation.record().covering()


def get_file_log_table(warehouse: Warehouse, table: str) -> AppendOnlyTable:
    """Return the file validation log of the views, SMS or verdicts feed."""
    return getattr(warehouse, _FEEDS[table].log)


def get_check_notice_table(warehouse: Warehouse, table: str) -> RunNotificationTable:
    """Return the table of a feed's recent fully logged runs, with ``checks`` counts if known."""
    return getattr(warehouse, _FEEDS[table].notices)


def is_after_run(run_no: int) -> Column:
    """Build a partition-pruning filter for the checks logged after run ``run_no``."""
    return (col("run_block") >= run_no // _RUNS_PER_BLOCK) & (col("run_no") > run_no)


def may_have_events_from(start: datetime) -> Column:
    """Build a file log partition filter for files that may have events at or after ``start``."""
    return (col("delivery_date") >= (as_utc(start) - DAY).date()) | (
        col("is_ahead") == 1
    )


def get_repair_start(warehouse: Warehouse) -> datetime | None:
    """Return the earliest arrival hour of views affected by a repair, or None once cleared."""
    hour = warehouse.marks.get(_REPAIRED)
    return None if hour is None else EPOCH + hour * HOUR


def clear_repair_marker(warehouse: Warehouse) -> None:
    warehouse.marks.clear(_REPAIRED)


def build_delivery_log(warehouse: Warehouse) -> DataFrame:
    """Count the loaded views and stored sightings per run, delivery date and outcome."""
    sighting_counts = warehouse.extracted_assets.count_by("source_file")
    return (
        warehouse.delivered_files.read()
        .join(
            sighting_counts.withColumnRenamed("delivery", "run_no"),
            ["run_no", "source_file"],
            "left",
        )
        .groupBy("run_no", "delivery_date", "outcome")
        .agg(
            F.sum("loaded_rows").alias("views"),
            expr("coalesce(sum(count), 0) AS sightings"),
        )
    )


def _names(files: list[Row]) -> frozenset[str]:
    return frozenset(file.source_file for file in files)


def _to_epoch_hour(ts: datetime) -> int:
    return (as_utc(ts) - EPOCH) // HOUR
