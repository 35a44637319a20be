"""Stream sources that read only validated files.

Spark's file source reads a missing column as nulls, fails permanently on a corrupt file, and never
re-reads a path, so repaired files are ignored. A validated feed follows the validation results
instead. Each batch is a list of valid files, which are then read in place.

The stream watches only the notifications for the last few validation runs and reads only the latest
partitions of the file log, so the listing cost per batch does not grow with history. A stream that
starts late, or was down while notifications expired, catches up from the log.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, explode, lit, max_by, struct

from threatflow.functions.timegrid import HOUR, period_index, get_time_bounds
from threatflow.plans.intake import (
    get_check_notice_table,
    get_file_log_table,
    is_after_run,
    may_have_events_from,
)
from threatflow.sources import schemas
from threatflow.sources.inputs import Inputs
from threatflow.sources.landing import SOUND, LandingTable
from threatflow.sources.warehouse import Warehouse

ANNOUNCED_RUN_COLUMN = "announced_run"


@dataclass(frozen=True)
class ValidatedFeed:
    """A feed of views, messages or verdicts from files that a warehouse job has validated."""

    inputs: Inputs
    warehouse: Warehouse
    table: str
    steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> ValidatedFeed:
        """Return a feed with a stateless transformation added, like ``DataFrame.transform``."""
        return replace(self, steps=(*self.steps, step))

    def announcements(self) -> DataFrame:
        """Return a streaming DataFrame with one row per completed validation run."""
        reader = self.inputs.spark.readStream.schema(schemas.to_ddl(schemas.CHECK_RUNS))
        reader = reader.options(recursiveFileLookup=True, ignoreMissingFiles=True)
        runs = reader.parquet(
            get_check_notice_table(self.warehouse, self.table).location
        )
        run = struct(lit(self.table).alias("table"), *schemas.CHECK_RUNS)
        return runs.select(run.alias(ANNOUNCED_RUN_COLUMN))

    def take(self, batch_df: DataFrame, stream_name: str, batch_id: int) -> list[Row]:
        """Return the passed checks since the previous batch, up to the latest announced run.

        Odd and even batches store their end offsets under separate keys, so a replayed batch can
        still find its start offset.
        """
        offsets = self.warehouse.marks
        previous_key, current_key = (
            f"{stream_name}_{self.table}_{n % 2}" for n in (batch_id - 1, batch_id)
        )
        start_offset = offsets.get(previous_key) if batch_id else 0
        announced = batch_df.select(f"{ANNOUNCED_RUN_COLUMN}.*").filter(
            col("table") == self.table
        )
        expected_counts = {run.run_no: run.checks for run in announced.collect()}
        end_offset = max(start_offset, offsets.get(current_key) or 0, *expected_counts)
        offsets.set(current_key, end_offset)

        file_log = get_file_log_table(self.warehouse, self.table)
        in_range = is_after_run(start_offset) & (col("run_no") <= end_offset)
        checks = file_log.read().filter(in_range).drop("event_hours").collect()
        actual_counts = Counter(check.run_no for check in checks)
        # Without a metastore, the catalog does not see partitions added by another process.
        if any(
            actual_counts[run_no] != expected_counts.get(run_no)
            for run_no in range(start_offset + 1, end_offset + 1)
        ):
            file_log.discover()
            checks = file_log.read().filter(in_range).drop("event_hours").collect()
        return [check for check in checks if check.outcome == SOUND]

    def rows_of(self, checks: Sequence[Row], corrections: bool = True) -> DataFrame:
        """Return the rows of the files that passed these checks, reading each file once.

        A file modified since its check is revalidated, and skipped if it is missing or invalid.
        If ``corrections`` is false, new versions of previously valid files are also skipped.
        """
        checks = [check for check in checks if corrections or check.replaces is None]
        landing = LandingTable(self.inputs, self.table)
        current_stamps = {
            check.source_file: landing.stamp_of(check.source_file) for check in checks
        }
        valid_files = {
            check.source_file
            for check in checks
            if check.stamp == current_stamps[check.source_file]
        }
        if changed_files := [
            file
            for file, stamp in current_stamps.items()
            if stamp and file not in valid_files
        ]:
            revalidated = landing.inspect(changed_files).filter(col("outcome") == SOUND)
            valid_files |= {check.source_file for check in revalidated.collect()}
        df = landing.read(valid_files).drop("source_file")
        return reduce(lambda acc, step: step(acc), self.steps, df)

    def rows_around(self, timestamps_df: DataFrame, column: str) -> DataFrame:
        """Return the rows of all valid files with events in any hour of ``timestamps_df``.

        ``timestamps_df`` should be materialized, as it is evaluated more than once.
        """
        bounds = get_time_bounds(timestamps_df, column)
        checks = self._passed().filter(
            may_have_events_from(bounds[0]) if bounds else lit(False)
        )
        latest_check = max_by(struct("stamp", "event_hours"), "run_no").alias("newest")
        files = (
            checks.groupBy("source_file")
            .agg(latest_check)
            .select("source_file", "newest.*")
        )
        hours = timestamps_df.select(
            period_index(column, HOUR).alias("hour")
        ).distinct()
        matched = files.withColumn("hour", explode("event_hours")).join(
            hours, "hour", "left_semi"
        )
        return self.rows_of(matched.select("source_file", "stamp").distinct().collect())

    def corrected_hours(self, checks: Sequence[Row]) -> DataFrame:
        """Return each ``hour`` index with events in any valid version of the replaced files."""
        delivery_dates = {
            check.source_file: check.delivery_date for check in checks if check.replaces
        }
        candidates = self._passed().filter(
            col("delivery_date").isin(set(delivery_dates.values()))
        )
        versions = candidates.filter(col("source_file").isin(set(delivery_dates)))
        return versions.select(explode("event_hours").alias("hour")).distinct()

    def _passed(self) -> DataFrame:
        return (
            get_file_log_table(self.warehouse, self.table)
            .read()
            .filter(col("outcome") == SOUND)
        )


StreamSource = DataFrame | ValidatedFeed
"""A streaming DataFrame, or a validated feed used in place of one."""
