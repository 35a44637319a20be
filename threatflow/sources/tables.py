"""Idempotent writes to partitioned Parquet tables in Spark's catalog.

Parquet has no ``DELETE`` or ``MERGE``, so every change is a partition overwrite. Spark stages the
new files and commits them only after all tasks succeed, so a failed write leaves the existing data
unchanged. All changes go through table statements; this module never modifies files directly. Each
table assumes a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, date, datetime
from threading import Lock

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds

from threatflow.functions.timegrid import as_utc
from threatflow.session import create_local_df
from threatflow.sources.schemas import Columns, to_ddl

PartitionValue = date | int | str
Partition = tuple[PartitionValue, ...]

_PARTITION_VALUE_PARSERS = {
    "date": date.fromisoformat,
    "int": int,
    "bigint": int,
    "string": str,
}
# Spark's default codec does not compress hexadecimal IDs, whereas zstd halves their size.
_WRITE_OPTIONS = {"partitionOverwriteMode": "dynamic", "compression": "zstd"}
_PARTITION_CACHE: ContextVar[dict[Table, set[Partition]]] = ContextVar("listings")


@contextmanager
def remembered_partitions() -> Iterator[None]:
    """Cache partition listings within the block. Inserting into a table invalidates its entry.

    Intended for a single job run, during which nothing else writes to the job's tables.
    """
    token = _PARTITION_CACHE.set(_PARTITION_CACHE.get({}))
    try:
        yield
    finally:
        _PARTITION_CACHE.reset(token)


class Table:
    """A partitioned catalog table, created on first use.

    Args:
        columns: the schema exposed to readers.
        partitioning: the partition columns, which need not appear in ``columns``.
        bucketing: the SQL clause that buckets each partition, if any.
        file_options: Parquet writer options.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        columns: Columns,
        partitioning: Columns,
        bucketing: str = "",
        file_options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        self.location = location
        self.columns = list(columns)
        self._partitioning = partitioning
        self._listing_lock = Lock()
        data_columns = {
            column: dtype
            for column, dtype in columns.items()
            if column not in partitioning
        }
        self._stored_columns = {**data_columns, **partitioning}
        self._declare(bucketing, {**_WRITE_OPTIONS, **(file_options or {})})

    def _declare(self, bucketing: str, options: Mapping[str, str]) -> None:
        options_sql = ", ".join(
            f"'{name}' '{value}'" for name, value in options.items()
        )
        statement = (
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self._stored_columns)}) USING parquet "
            f"OPTIONS ({options_sql}) PARTITIONED BY ({', '.join(self._partitioning)}) {bucketing}"
        )
        try:
            self.spark.sql(statement)
        except SparkRuntimeException as error:
            if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            # Without a metastore, table definitions do not persist across sessions. Register the
            # previous session's files as an external table.
            self.spark.sql(
                f"{statement} LOCATION :location", {"location": self.location}
            )
            self.spark.catalog.recoverPartitions(self.name)

    def partitions(self) -> list[PartitionValue]:
        """Return the distinct committed values of the first partition column, in ascending order."""
        return sorted({partition[0] for partition in self._registered()})

    def is_new(self) -> bool:
        """Return whether the table has no partitions yet, so a write cannot overwrite any data."""
        return not self._registered()

    def _registered(self) -> list[Partition]:
        return sorted(self._listing())

    def _listing(self) -> set[Partition]:
        cache = _PARTITION_CACHE.get({})
        with self._listing_lock:
            if self not in cache:
                partition_rows = self.spark.sql(
                    f"SHOW PARTITIONS {self.name}"
                ).collect()
                cache[self] = {
                    self._partition_of(row.partition.split("/"))
                    for row in partition_rows
                }
            return cache[self]

    def _remembered(self) -> set[Partition]:
        with self._listing_lock:
            return _PARTITION_CACHE.get({}).get(self, set())

    def _scan(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        # Another application may have written to the table since Spark cached its file listing.
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        if partitions is None:
            return df
        if not partitions:
            return df.filter("false")
        first_column, dtype = next(iter(self._partitioning.items()))
        first_values = ", ".join(
            {f"{dtype}('{partition[0]}')" for partition in partitions}
        )
        string_casts = ", ".join(f"string({column})" for column in self._partitioning)
        partition_keys = ", ".join(
            f"'{'/'.join(map(str, partition))}'" for partition in partitions
        )
        return df.filter(
            f"{first_column} IN ({first_values}) AND concat_ws('/', {string_casts}) IN ({partition_keys})"
        )

    def _insert(self, df: DataFrame, overwrite: bool = False) -> None:
        df.select(*self._stored_columns).write.insertInto(self.name, overwrite)
        # Spark refreshes its cached file listing only in the session that performed the write.
        if df.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self.name)
        with self._listing_lock:
            _PARTITION_CACHE.get({}).pop(self, None)

    def _overwrite(self, df: DataFrame, partitions: Collection[Partition]) -> None:
        """Overwrite the partitions present in ``df`` and clear the rest of ``partitions``."""
        old_files = self._files(partitions)
        self._insert(df, overwrite=True)
        # Dynamic overwrite skips partitions that receive no rows, leaving their old files in place.
        stale_files = old_files and old_files & self._files(partitions)
        self._drop({self._partition_of(file.split("/")[:-1]) for file in stale_files})

    def _register(self, partitions: Collection[Partition]) -> None:
        """Register the partitions in the catalog so they count as written, even if empty."""
        if partitions:
            specs = " ".join(map(self._spec, partitions))
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs}")
            self._remembered().update(partitions)

    def _drop(self, partitions: Collection[Partition]) -> None:
        if not partitions:
            return
        # Dropping an external table's partition leaves its files behind, and the next partition
        # recovery would restore the rows. Truncate the partition first.
        if self.spark.catalog.getTable(self.name).tableType == "EXTERNAL":
            nulls = ", ".join(
                ["NULL"] * (len(self._stored_columns) - len(self._partitioning))
            )
            for spec in map(self._spec, partitions):
                self.spark.sql(
                    f"INSERT OVERWRITE {self.name} {spec} SELECT {nulls} LIMIT 0"
                )
        specs = ", ".join(map(self._spec, partitions))
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")
        self._remembered().difference_update(partitions)

    def _files(self, partitions: Collection[Partition]) -> set[str]:
        return set(self._scan(partitions).inputFiles()) if partitions else set()

    def _partition_of(self, path_parts: list[str]) -> Partition:
        """The partition of a path that ends in folders such as ``view_date=2024-01-30``."""
        typed_parts = zip(
            self._partitioning.values(), path_parts[-len(self._partitioning) :]
        )
        return tuple(
            _PARTITION_VALUE_PARSERS[dtype](part.partition("=")[2])
            for dtype, part in typed_parts
        )

    def _spec(self, partition: Partition) -> str:
        values = (
            f"{column} = '{value}'"
            for column, value in zip(self._partitioning, partition)
        )
        return f"PARTITION ({', '.join(values)})"


class SnapshotTable(Table):
    """A table of full snapshots, with one partition per ``snapshot_ts``.

    A partition is registered only after its write completes, even if it has no rows. A failed run
    is therefore invisible to readers, while an empty result counts as the latest state.
    """

    def __init__(
        self, spark: SparkSession, name: str, location: str, columns: Columns
    ) -> None:
        super().__init__(spark, name, location, columns, {"epoch": "bigint"})

    def read(self) -> DataFrame:
        """Read all retained snapshots."""
        return self._scan().select(*self.columns)

    def row_time(self) -> Column:
        """Return the timestamp column used for retention."""
        return col("snapshot_ts")

    def latest(self, as_of: datetime | None = None) -> datetime | None:
        """Return the timestamp of the latest committed snapshot, at or before ``as_of`` if given."""
        epochs = [
            epoch
            for epoch in self.partitions()
            if as_of is None or epoch <= _to_epoch_seconds(as_of)
        ]
        return datetime.fromtimestamp(epochs[-1], UTC) if epochs else None

    def snapshot(self, snapshot_ts: datetime | None) -> DataFrame:
        """Read one snapshot. Returns an empty DataFrame if ``snapshot_ts`` is ``None``."""
        return self._scan(
            [(_to_epoch_seconds(snapshot_ts),)] if snapshot_ts else []
        ).select(*self.columns)

    def snapshot_as_of(self, as_of: datetime | None = None) -> DataFrame:
        """Read the latest committed snapshot, at or before ``as_of`` if given."""
        return self.snapshot(self.latest(as_of))

    def replace_snapshot(self, df: DataFrame, *timestamps: datetime) -> None:
        """Overwrite the snapshots at ``timestamps`` with the matching rows of ``df``."""
        epochs = [_to_epoch_seconds(ts) for ts in timestamps]
        df = df.withColumn("epoch", unix_seconds("snapshot_ts"))
        df = df.filter(col("epoch").isin(epochs))
        existing_partitions = [
            (epoch,) for epoch in self.partitions() if epoch in epochs
        ]
        self._overwrite(
            df.hint("rebalance", "epoch") if len(epochs) > 1 else df,
            existing_partitions,
        )
        self.mark_finished(*timestamps)

    def mark_finished(self, *timestamps: datetime) -> None:
        """Register snapshots as committed, even if empty or written through another catalog."""
        self._register([(_to_epoch_seconds(ts),) for ts in timestamps])

    def expire(self, cutoff: datetime) -> None:
        """Delete the snapshots strictly before ``cutoff``."""
        self._drop(
            [
                (epoch,)
                for epoch in self.partitions()
                if epoch < _to_epoch_seconds(cutoff)
            ]
        )


class OverwriteTable(Table):
    """A table that is always fully overwritten, such as a queue or a list.

    Spark truncates an unpartitioned table before computing the new rows. Using a single partition
    makes it stage them first, so readers still see the previous data if a run fails.
    """

    def __init__(
        self, spark: SparkSession, name: str, location: str, columns: Columns
    ) -> None:
        super().__init__(spark, name, location, columns, {"edition": "int"})

    def read(self) -> DataFrame:
        return self._scan().select(*self.columns)

    def replace(self, df: DataFrame) -> None:
        self._overwrite(df.withColumn("edition", lit(0)), self._registered())

    def clear(self) -> None:
        self._drop(self._registered())


class AppendOnlyTable(Table):
    """An append-only table. Reads include the partition columns so callers can filter on them."""

    def read(self) -> DataFrame:
        return self._scan()

    def append(self, df: DataFrame) -> None:
        self._insert(df)

    def discover(self) -> None:
        """List the whole table directory to recover partitions written through another catalog."""
        self.spark.catalog.recoverPartitions(self.name)


class RunNotificationTable(Table):
    """One row per recent run of a job, so a file stream can poll the table at constant cost."""

    KEPT_RUNS = 20

    def __init__(
        self, spark: SparkSession, name: str, location: str, columns: Columns
    ) -> None:
        super().__init__(spark, name, location, columns, {"number": "int"})

    def post(self, run_number: int, row: tuple) -> None:
        """Insert the run's row if it does not exist yet, retaining only the last ``KEPT_RUNS``."""
        existing_partitions = self._registered()
        if (run_number,) not in existing_partitions:
            notification_df = create_local_df(
                self.spark, to_ddl(self._stored_columns), [(*row, run_number)]
            )
            self._insert(notification_df, overwrite=True)
            self._drop([*existing_partitions, (run_number,)][: -self.KEPT_RUNS])


class ProgressMarkerTable(Table):
    """Named integer markers, such as a job's progress. Each is stored as an empty partition."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        partitioning = {"mark": "string", "number": "bigint"}
        super().__init__(spark, name, location, {"note": "string"}, partitioning)

    def get(self, marker: str) -> int | None:
        return max((value for _, value in self._held(marker)), default=None)

    def set(self, marker: str, value: int) -> None:
        self._register([(marker, value)])
        self._drop(
            [
                partition
                for partition in self._held(marker)
                if partition != (marker, value)
            ]
        )

    def clear(self, marker: str) -> None:
        self._drop(self._held(marker))

    def _held(self, marker: str) -> list[Partition]:
        return [partition for partition in self._registered() if partition[0] == marker]


class View:
    """A catalog view over a subset of a table's rows and columns."""

    def __init__(self, spark: SparkSession, name: str, query: str) -> None:
        self.spark = spark
        self.name = name
        spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {query}")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def redefine(self, query: str) -> None:
        self.spark.sql(f"ALTER VIEW {self.name} AS {query}")


def _to_epoch_seconds(ts: datetime) -> int:
    return int(as_utc(ts).timestamp())
