"""Time-partitioned tables whose writes touch only the affected partitions."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Mapping
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, lit, pmod, when, xxhash64

from threatflow.functions.timegrid import (
    DAY,
    MINUTE,
    as_utc,
    start_of_day,
    period_index,
    get_time_bounds,
    utc_date,
    utc_midnight,
    in_time_range,
)
from threatflow.session import get_task_count
from threatflow.sources.schemas import Columns
from threatflow.sources.tables import Partition, Table

_WHOLE_DAY_SEGMENT = -1
# A write that spans more dates than this is treated as a backfill.
_BULK_LOAD_THRESHOLD_DAYS = 5
# Above this many partitions per write, opening the files costs as much as writing the data.
_PARTITION_COUNT_THRESHOLD = 60


class DailyTable(Table):
    """A table partitioned by UTC date, with optional subpartitions.

    Args:
        time_column: the row timestamp column. If omitted, midnight of the row's date is used.
        segment: subpartitions each date by ``from_minute``, so that refreshing part of a day does
            not rewrite the rest. A backfill leaves its earlier dates unsegmented, and existing
            dates keep their layout.
        split_by: additional partition columns.
        sort_by: the column to sort each file by, which enables data skipping on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        columns: Columns,
        date_column: str,
        time_column: str | None = None,
        segment: timedelta | None = None,
        split_by: Columns | None = None,
        sort_by: str | None = None,
        file_options: Mapping[str, str] | None = None,
    ) -> None:
        time_partitioning = {date_column: "date"} | (
            {"from_minute": "int"} if segment else {}
        )
        partitioning = {**time_partitioning, **(split_by or {})}
        super().__init__(
            spark, name, location, columns, partitioning, file_options=file_options
        )
        self._date_column = date_column
        self._time_column = time_column
        self._segment = segment
        self._sort_by = sort_by

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the rows in ``[start, end)``, using partition pruning."""
        return self._scan().filter(self._within(start, end)).select(*self.columns)

    def read_around(self, times_df: DataFrame) -> DataFrame:
        """Read all rows of the partitions that cover any timestamp in ``times_df``."""
        return self._scan(self._holding(self._segments_of(times_df))).select(
            *self.columns
        )

    def fingerprint(self, start: datetime, end: datetime) -> int:
        """Return a hash that changes whenever rows in ``[start, end)`` are written."""
        return hash(frozenset(self._files(self._touching(start, end))))

    def row_time(self) -> Column:
        """Return the timestamp expression used for windowing and retention."""
        return (
            col(self._time_column)
            if self._time_column
            else utc_midnight(self._date_column)
        )

    def latest_before(self, end: datetime | None = None) -> datetime | None:
        """Return the latest timestamp, before ``end`` if given, scanning newest partitions first."""
        for partition in reversed(self._touching(None, end)):
            df = self._scan([partition]).filter(self._within(None, end))
            if bounds := get_time_bounds(df, self._time_column):
                return bounds[1]
        return None

    def append(self, df: DataFrame) -> None:
        """Append rows to a log table. Intended for data that spans one or two dates."""
        self._insert(self._filed(df, date.min))

    def replace_window(
        self,
        df: DataFrame,
        start: datetime | None = None,
        end: datetime | None = None,
        come_by_date: bool = False,
    ) -> None:
        """Overwrite ``[start, end)`` with the rows of ``df`` in that window, even if there are none.

        An empty window inside an existing partition is appended to, so only a rerun has to rewrite
        that partition's other rows. Writes to many partitions are shuffled so that tasks do not
        each add a file to every partition, unless ``come_by_date`` indicates that the input is
        already clustered by date.
        """
        self._replace_in(self._touching(start, end), df, start, end, come_by_date)

    def _replace_in(
        self,
        partitions: list[Partition],
        df: DataFrame,
        start: datetime | None,
        end: datetime | None,
        come_by_date: bool,
    ) -> None:
        first_day, last_day = self._day_range(start, end)
        num_days = (last_day - first_day).days + 1
        segmented_from = (
            first_day
            if num_days <= _BULK_LOAD_THRESHOLD_DAYS
            else as_utc(end).date() if end else date.max
        )
        num_partitions = 1 if come_by_date else num_days
        if self._segment and end:
            segments_start = max(
                as_utc(start or start_of_day(end)), start_of_day(segmented_from)
            )
            num_partitions += math.ceil((as_utc(end) - segments_start) / self._segment)
        in_window = self._within(start, end)
        df = self._filed(df, segmented_from).filter(in_window)
        partly_covered = [p for p in partitions if not self._covers(p, start, end)]
        if (
            partly_covered
            and partly_covered == partitions
            and num_days == 1
            and self.read(start, end).isEmpty()
        ):
            self._insert(self._clustered(df, num_partitions))
        else:
            retained_df = self._scan(partly_covered).filter(~in_window)
            self._overwrite(
                self._clustered(df, num_partitions).unionByName(retained_df), partitions
            )

    def mark_written(self, days: Collection[date]) -> None:
        """Register unsegmented dates so they appear in ``partitions``, even if they have no rows."""
        self._register([(day,) for day in days])

    def replace_keys(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Replace the existing rows that match ``keys_df`` (null-safe) with ``df``.

        ``keys_df`` must include the table's time or date column, and is evaluated twice.
        """
        segments = self._segments_of(keys_df)
        if not segments:
            return
        partitions = self._holding(segments)
        join_conditions = [
            expr(f"stored.{name} <=> replaced.{name}") for name in keys_df.columns
        ]
        existing_df = self._scan(partitions).alias("stored")
        retained_df = existing_df.join(
            keys_df.alias("replaced"), join_conditions, "left_anti"
        )
        merged_df = self._filed(df, _get_first_segmented_date(segments)).unionByName(
            retained_df
        )
        self._overwrite(self._clustered(merged_df, len(segments)), partitions)

    def expire(self, cutoff: datetime) -> None:
        """Delete the rows strictly before ``cutoff``."""
        partitions = self._touching(None, cutoff)
        partly_covered = [p for p in partitions if not self._covers(p, None, cutoff)]
        self._drop(set(partitions).difference(partly_covered))
        if partly_covered and not self.read(None, cutoff).isEmpty():
            self._overwrite(
                self._scan(partly_covered).filter(self._within(cutoff, None)),
                partly_covered,
            )

    def _insert(self, df: DataFrame, overwrite: bool = False) -> None:
        if self._sort_by:
            df = df.sortWithinPartitions(*self._partitioning, self._sort_by)
        super()._insert(df, overwrite)

    def _date(self) -> Column:
        return (
            utc_date(self._time_column) if self._time_column else col(self._date_column)
        )

    def _minute(self) -> Column:
        """Return the minute of the day at which a row's segment starts."""
        if not self._segment:
            return lit(_WHOLE_DAY_SEGMENT)
        segment_index = pmod(
            period_index(self._time_column, self._segment), DAY // self._segment
        )
        return (segment_index * (self._segment // MINUTE)).cast("int")

    def _is_divided(self, segmented_from: date) -> Column:
        """Check if a row's date is already segmented, or is new and on or after ``segmented_from``."""
        segmented_by_day = {
            day: minute != _WHOLE_DAY_SEGMENT for day, minute, *_ in self._registered()
        }
        exception_dates = [
            f"DATE '{day}'"
            for day, segmented in segmented_by_day.items()
            if segmented != (day >= segmented_from)
        ]
        is_exception = (
            f"{self._date_column} IN ({', '.join(exception_dates)})"
            if exception_dates
            else "false"
        )
        return expr(
            f"({self._date_column} >= DATE '{segmented_from}') != ({is_exception})"
        )

    def _filed(self, df: DataFrame, segmented_from: date) -> DataFrame:
        """Add the time partition columns and select the stored columns."""
        df = df.withColumn(self._date_column, self._date())
        if self._segment:
            minute = when(self._is_divided(segmented_from), self._minute()).otherwise(
                _WHOLE_DAY_SEGMENT
            )
            df = df.withColumn("from_minute", minute)
        return df.select(*self._stored_columns)

    def _clustered(self, df: DataFrame, num_partitions: int) -> DataFrame:
        """Cluster rows by table partition, while still splitting skewed partitions across tasks."""
        if num_partitions <= 2:
            return df
        if num_partitions <= _PARTITION_COUNT_THRESHOLD:
            return df.hint("rebalance", *self._partitioning)
        # Rebalancing is size-based, so a single task would open the files of all small partitions.
        range_keys = (xxhash64(*self._partitioning), xxhash64(*df.columns))
        return df.repartitionByRange(get_task_count(self.spark), *range_keys)

    def _segments_of(self, df: DataFrame) -> set[tuple[date, int]]:
        """Collect the distinct (date, segment) pairs in ``df``, about one per target partition."""
        return set(
            map(tuple, df.select(self._date(), self._minute()).distinct().collect())
        )

    def _holding(self, segments: set[tuple[date, int]]) -> list[Partition]:
        target_segments = segments | {(day, _WHOLE_DAY_SEGMENT) for day, _ in segments}
        return [p for p in self._registered() if self._segment_of(p) in target_segments]

    def _segment_of(self, partition: Partition) -> tuple[date, int]:
        return partition[0], partition[1] if self._segment else _WHOLE_DAY_SEGMENT

    def _span(self, partition: Partition) -> tuple[datetime, datetime]:
        """Return the half-open time range that a partition covers."""
        day, minute = self._segment_of(partition)
        if minute == _WHOLE_DAY_SEGMENT:
            duration = DAY if self._time_column else timedelta.resolution
            return start_of_day(day), start_of_day(day) + duration
        return (
            start_of_day(day) + minute * MINUTE,
            start_of_day(day) + minute * MINUTE + self._segment,
        )

    def _touching(
        self, start: datetime | None, end: datetime | None
    ) -> list[Partition]:
        return [
            partition
            for partition in self._registered()
            if (start is None or as_utc(start) < self._span(partition)[1])
            and (end is None or self._span(partition)[0] < as_utc(end))
        ]

    def _covers(
        self, partition: Partition, start: datetime | None, end: datetime | None
    ) -> bool:
        span_start, span_end = self._span(partition)
        return (start is None or as_utc(start) <= span_start) and (
            end is None or span_end <= as_utc(end)
        )

    def _within(self, start: datetime | None, end: datetime | None) -> Column:
        """Build a ``[start, end)`` filter that uses the partition columns to allow pruning."""
        first_day, last_day = self._day_range(start, end)
        date_column = self._date_column
        predicates = [f"{date_column} BETWEEN DATE '{first_day}' AND DATE '{last_day}'"]
        if self._segment and start:
            lower_minute = (
                as_utc(start) - self._segment - start_of_day(first_day)
            ) / MINUTE
            predicates += [
                f"({date_column} > DATE '{first_day}' OR from_minute NOT BETWEEN 0 AND {lower_minute})"
            ]
        if self._segment and end:
            upper_minute = (as_utc(end) - start_of_day(last_day)) / MINUTE
            predicates += [
                f"({date_column} < DATE '{last_day}' OR from_minute < {upper_minute})"
            ]
        partition_filter = expr(" AND ".join(predicates))
        if self._time_column:
            return partition_filter & in_time_range(self._time_column, start, end)
        return partition_filter

    def _day_range(
        self, start: datetime | None, end: datetime | None
    ) -> tuple[date, date]:
        """Return the first and last date that can contain rows in ``[start, end)``."""
        first_day, last_day = date.min, date.max
        if start is not None:
            skip_start_date = self._time_column is None and as_utc(
                start
            ) > start_of_day(start)
            first_day = start_of_day(start).date() + skip_start_date * DAY
        if end is not None:
            last_day = start_of_day(end - datetime.resolution).date()
        return first_day, last_day


class DeliveryTable(DailyTable):
    """A log table loaded in numbered deliveries, each written to its own partitions.

    Adding a delivery never rewrites existing data, even for late-arriving rows, and retrying it
    after a failure is idempotent. Input rows must include the ``delivery`` column.
    """

    def __init__(self, *args: Any, **kwargs: Any) -> None:
        super().__init__(*args, split_by={"delivery": "bigint"}, **kwargs)

    def read_deliveries(self, delivery_ids: Collection[int]) -> DataFrame:
        return (
            self._scan()
            .filter(col("delivery").isin(*delivery_ids))
            .select(*self.columns)
        )

    def count_by(self, column: str) -> DataFrame:
        return self._scan().groupBy("delivery", column).count()

    def replace_deliveries(
        self,
        df: DataFrame,
        delivery_ids: Collection[int],
        retention_cutoff: datetime | None = None,
    ) -> None:
        """Overwrite the given deliveries with ``df``, which a segmented table evaluates twice.

        Rows before ``retention_cutoff`` (a midnight) are written to a single date partition,
        since they are about to expire.
        """
        segments = self._segments_of(df) if self._segment else set()
        df = self._filed(df, _get_first_segmented_date(segments))
        if retention_cutoff:
            min_date = lit((retention_cutoff - DAY).date())
            df = df.withColumn(self._date_column, greatest(self._date_column, min_date))
        existing_partitions = [p for p in self._registered() if p[-1] in delivery_ids]
        self._overwrite(self._clustered(df, len(segments)), existing_partitions)

    def replace_arrivals(
        self,
        df: DataFrame,
        delivery_ids: Collection[int],
        start: datetime | None,
        end: datetime | None,
    ) -> None:
        """Like ``replace_window``, for rows of the given deliveries already clustered by date.

        On partially covered dates, other deliveries with no rows in the window are not rewritten.
        """
        partitions = self._touching(start, end)
        partly_covered = [
            partition
            for partition in partitions
            if partition[-1] not in delivery_ids
            and not self._covers(partition, start, end)
        ]
        unaffected = set(partly_covered).difference(
            self._having(partly_covered, self._within(start, end))
        )
        self._replace_in(
            [p for p in partitions if p not in unaffected], df, start, end, True
        )

    def withdraw(self, condition: Column, delivery_ids: range) -> None:
        """Delete the rows that match ``condition`` from the given deliveries."""
        partitions = [p for p in self._registered() if p[-1] in delivery_ids]
        if affected := self._having(partitions, condition):
            self._overwrite(self._scan(affected).filter(~condition), affected)

    def _having(
        self, partitions: list[Partition], condition: Column
    ) -> list[Partition]:
        matching_df = (
            self._scan(partitions)
            .filter(condition)
            .select(*self._partitioning)
            .distinct()
        )
        return list(map(tuple, matching_df.collect())) if partitions else []

    def _is_divided(self, segmented_from: date) -> Column:
        return col(self._date_column) >= expr(f"DATE '{segmented_from}'")


class BatchTable(DeliveryTable):
    """A log of streaming micro-batches, compacted so the partition count scales with hours covered.

    An hour's batches are compacted once the hour is idle or has too many partitions. A compacted
    partition with delivery ``-n`` contains all batches before ``n`` and supersedes them, so neither
    a failure before they are dropped nor a replay of one of them produces duplicates.
    """

    # An hour is considered idle after this many consecutive batches with no rows for it.
    QUIET_BATCHES = 12
    MAX_PARTITIONS_PER_HOUR = 24

    def replace_delivery(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite a batch with ``df``, which is evaluated twice. Earlier batches are final."""
        self._merge_before(batch_id)
        self.replace_deliveries(df.withColumn("delivery", lit(batch_id)), [batch_id])

    def drop_before(self, cutoff: datetime) -> None:
        """Drop the partitions that lie entirely before ``cutoff``, without rewriting any data."""
        self._drop([p for p in self._registered() if self._covers(p, None, cutoff)])

    def _merge_before(self, batch_id: int) -> None:
        deliveries_by_hour = defaultdict(list)
        for partition in self._registered():
            if partition[-1] < batch_id:
                deliveries_by_hour[partition[:-1]].append(partition[-1])
        partitions_to_compact = [
            (*hour, delivery_id)
            for hour, delivery_ids in deliveries_by_hour.items()
            if self._is_due(delivery_ids, batch_id)
            for delivery_id in delivery_ids
        ]
        if partitions_to_compact:
            compacted_df = self._scan(partitions_to_compact).withColumn(
                "delivery", lit(-batch_id)
            )
            self._insert(
                compacted_df.hint("rebalance", *self._partitioning), overwrite=True
            )
            self._drop(partitions_to_compact)

    def _is_due(self, delivery_ids: list[int], batch_id: int) -> bool:
        batches_since_write = batch_id - max(map(abs, delivery_ids))
        at_partition_limit = len(delivery_ids) >= self.MAX_PARTITIONS_PER_HOUR
        return len(delivery_ids) > 1 and batches_since_write > (
            0 if at_partition_limit else self.QUIET_BATCHES
        )

    def _registered(self) -> list[Partition]:
        return self._counted_and_merged_away()[0]

    def _scan(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        if partitions is None:
            active, superseded = self._counted_and_merged_away()
            partitions = active if superseded else None
        return super()._scan(partitions)

    def _drop(self, partitions: Collection[Partition]) -> None:
        # Drop superseded partitions first; without their compacted partition they would reappear.
        if partitions:
            superseded = self._counted_and_merged_away()[1]
            super()._drop(superseded)
            super()._drop(set(partitions).difference(superseded))

    def _counted_and_merged_away(self) -> tuple[list[Partition], list[Partition]]:
        partitions = super()._registered()
        compacted_before = {
            partition[:-1]: -partition[-1] for partition in reversed(partitions)
        }
        active = [p for p in partitions if abs(p[-1]) >= compacted_before[p[:-1]]]
        return active, sorted(set(partitions).difference(active))


def _get_first_segmented_date(segments: set[tuple[date, int]]) -> date:
    days = {day for day, _ in segments}
    return max(days) if len(days) > _BULK_LOAD_THRESHOLD_DAYS else date.min
