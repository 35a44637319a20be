"""The five-minute grid and the UTC calendar.

The expressions work on epoch seconds, so no result depends on the session's time zone.
"""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MINUTE = timedelta(minutes=1)
SLOT = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
SLOT_MINUTES = 5
SLOTS_PER_HOUR = HOUR // SLOT
MINUTE_OFFSETS = tuple(range(0, 60, SLOT_MINUTES))


def seconds(duration: timedelta) -> int:
    return duration // timedelta(seconds=1)


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to UTC. Naive datetimes are interpreted as UTC, never as local time."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def require_slot_aligned(moment: datetime) -> datetime:
    """Return ``moment`` in UTC, raising ``ValueError`` unless it is on a five-minute boundary."""
    moment = as_utc(moment)
    if (moment - EPOCH) % SLOT:
        raise ValueError(f"{moment.isoformat()} is not on the five-minute grid")
    return moment


def start_of_day(moment: date | datetime) -> datetime:
    """Truncate ``moment`` to the start of its UTC day."""
    day = as_utc(moment).date() if isinstance(moment, datetime) else moment
    return datetime.combine(day, time.min, UTC)


def subtract_months(moment: datetime, months: int) -> datetime:
    """Subtract ``months`` calendar months, clamping to the last day of the resulting month."""
    year, month = divmod(moment.year * 12 + moment.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return moment.replace(year=year, month=month + 1, day=min(moment.day, last_day))


def every(step: timedelta, start: datetime, end: datetime) -> list[datetime]:
    """Return the datetimes from ``start`` to ``end`` inclusive, at intervals of ``step``."""
    return [start + index * step for index in range((end - start) // step + 1)]


def merge_time_ranges(
    ranges: Iterable[tuple[datetime, datetime]],
) -> list[tuple[datetime, datetime]]:
    """Merge overlapping or adjacent half-open ranges into a sorted list, dropping empty ones."""
    merged: list[tuple[datetime, datetime]] = []
    for start, end in sorted(bounds for bounds in ranges if bounds[0] < bounds[1]):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def from_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def get_time_bounds(df: DataFrame, column: str) -> tuple[datetime, datetime] | None:
    """Return a column's min and max timestamps in UTC, or ``None`` if it has no non-null values."""
    min_micros, max_micros = df.agg(
        unix_micros(F.min(column)), unix_micros(F.max(column))
    ).first()
    return (
        None
        if min_micros is None
        else (from_micros(min_micros), from_micros(max_micros))
    )


def timestamp_lit(moment: datetime) -> Column:
    """Create a timestamp literal."""
    return lit(as_utc(moment))


def timestamp_array_lit(timestamps: Iterable[datetime]) -> Column:
    """Create an ``array<timestamp>`` literal."""
    literals = ", ".join(f"TIMESTAMP '{as_utc(ts).isoformat()}'" for ts in timestamps)
    return expr(f"CAST(array({literals}) AS array<timestamp>)")


def in_time_range(column: str, start: datetime | None, end: datetime | None) -> Column:
    """Check whether ``column`` is in ``[start, end)``. ``None`` leaves that side unbounded."""
    condition = lit(True)
    if start is not None:
        condition &= col(column) >= timestamp_lit(start)
    if end is not None:
        condition &= col(column) < timestamp_lit(end)
    return condition


def period_index(ts: Column | str, period: timedelta = SLOT) -> Column:
    """Return the number of whole periods between the epoch and ``ts``."""
    return floor(unix_seconds(ts) / seconds(period))


def period_start(index: Column, period: timedelta = SLOT) -> Column:
    """Return the start timestamp of a period; the inverse of :func:`period_index`."""
    return timestamp_seconds(index * seconds(period))


def to_slot_index(moment: datetime) -> int:
    """Return the five-minute :func:`period_index` of a Python datetime."""
    return (as_utc(moment) - EPOCH) // SLOT


def slots_between(spark: SparkSession, start: datetime, end: datetime) -> DataFrame:
    """Return one ``run_ts`` row per five-minute slot from ``start`` to ``end`` inclusive."""
    slot_index_df = spark.range(
        to_slot_index(start), to_slot_index(end) + 1, numPartitions=1
    )
    return slot_index_df.select(period_start(col("id")).alias("run_ts"))


def next_slot_index(ts: str) -> Column:
    """Return the index of the first five-minute boundary at or after ``ts``."""
    return period_index(col(ts) - lit(timedelta(microseconds=1))) + 1


def floor_time(ts: Column | str, period: timedelta = SLOT) -> Column:
    """Truncate ``ts`` to the start of its period (five minutes by default)."""
    return period_start(period_index(ts, period), period)


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to ``ts``, unaffected by DST in the session time zone."""
    return timestamp_micros(unix_micros(ts) + duration // timedelta(microseconds=1))


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    return period_start(unix_date(day).cast("long"), DAY)


def utc_minute(ts: Column | str) -> Column:
    """Return the UTC minute of the hour (0-59)."""
    return pmod(period_index(ts, MINUTE), 60).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, rounded down."""
    elapsed_micros = unix_micros(end) - unix_micros(start)
    return unix_seconds(timestamp_micros(elapsed_micros))
