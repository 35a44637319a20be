"""Merge-on-read tables with one current row per key, where upsert cost scales with the changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank, row_number, struct, when

from threatflow.functions.timegrid import timestamp_lit
from threatflow.operators.skew import filter_by_keys
from threatflow.session import materialize
from threatflow.sources.schemas import DATED_PLACEMENTS, PLACEMENTS, Columns
from threatflow.sources.tables import Table, View

# Versions that are multiples of this value are full snapshots.
_VERSIONS_PER_GENERATION = 1_000_000_000


class KeyedTable(Table):
    """A table with one current row per non-null key, exposed in the catalog as the view ``name``.

    Each upsert writes a delta version with only the changed rows and never overwrites existing
    data. Every ``FOLD_EVERY``-th upsert compacts the preceding deltas, which bounds the number of
    versions a read must merge. A new snapshot is written only once the deltas reach half the size
    of the current one.

    If ``buckets`` is set, the table is bucketed by its keys, so lookups on the full key never
    shuffle it, regardless of how many keys are requested.
    """

    FOLD_EVERY = 12

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        columns: Columns,
        keys: Sequence[str],
        time_column: str | None = None,
        buckets: int | None = None,
    ) -> None:
        by_clause = f"BY ({', '.join(keys)})"
        super().__init__(
            spark,
            f"{name}_versions",
            f"{location}_versions",
            {**columns, "is_deleted": "boolean"},
            {"version": "bigint"},
            (
                f"CLUSTERED {by_clause} SORTED {by_clause} INTO {buckets} BUCKETS"
                if buckets
                else ""
            ),
        )
        self._buckets = buckets
        self.columns = list(columns)
        self.keys = list(keys)
        self._time_column = time_column
        self.view = View(spark, name, self._current(self.name))

    def read(
        self, keys: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current rows. The result is unaffected by the next few upserts.

        ``keys`` holds some or all of the key columns and filters rows directly after the scan.
        ``where`` filters the current rows by a predicate, scanning each version only once.
        """
        versions_df = self._scan()
        if keys is not None and self._buckets and set(keys.columns) == set(self.keys):
            # Spark would ignore the bucketing if the other side had more partitions or a constant key.
            lookup_df = materialize(keys.distinct()).repartition(
                self._buckets, *self.keys
            )
            versions_df = versions_df.join(lookup_df, self.keys, "left_semi")
        elif keys is not None:
            versions_df = filter_by_keys(versions_df, keys)
        if where is not None:
            return self._current_where(versions_df, where)
        return self.spark.sql(self._current("{stored}"), stored=versions_df)

    def beside_stored(self, df: DataFrame) -> DataFrame:
        """Left join each key's current values onto ``df`` as the struct column ``stored``.

        ``df`` must have unique keys, and ``stored`` is null for new keys. ``df`` is shuffled once;
        a bucketed table is not shuffled.
        """
        value_struct = struct(*(name for name in self.columns if name not in self.keys))
        versions_df = self._scan([(v,) for v in self._live()]).select(
            *self.keys,
            "version",
            when(~col("is_deleted"), value_struct).alias("stored"),
        )
        joined_df = self.in_buckets(df).join(versions_df, self.keys, "left")
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("version"))
        )
        return (
            joined_df.withColumn("version", version_rank)
            .filter("version = 1")
            .drop("version")
        )

    def in_buckets(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's buckets, so grouping by key needs no new shuffle."""
        return df.repartition(self._buckets, *self.keys) if self._buckets else df

    def keys_where(self, condition: Column) -> DataFrame:
        """Return a superset of the keys whose current rows match ``condition``, with file skipping."""
        return (
            self._scan([(v,) for v in self._live()])
            .filter(condition)
            .select(*self.keys)
        )

    def row_time(self) -> Column:
        """Return the timestamp column used for retention."""
        return col(self._time_column)

    def upsert(self, df: DataFrame, deleted: DataFrame | None = None) -> None:
        """Upsert ``df`` and delete the keys in ``deleted``. Keys must be unique across both."""
        changes_df = df.select(*self.columns, lit(False).alias("is_deleted"))
        live_versions = self._live()
        if not live_versions:
            self._copy(changes_df, 0)
            return
        if deleted is not None:
            tombstones_df = deleted.select(*self.keys, lit(True).alias("is_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        version = live_versions[-1] + 1
        if (version - live_versions[0]) % self.FOLD_EVERY:
            self._write(changes_df, version)
        else:
            self._fold(changes_df.withColumn("version", lit(version)), live_versions)

    def expire(self, cutoff: datetime) -> None:
        """Delete the rows strictly before ``cutoff`` from every stored version."""
        is_expired = (self.row_time() < timestamp_lit(cutoff)).eqNullSafe(True)
        if not self._scan().filter(is_expired).isEmpty():
            old_partitions = self._registered()
            self._copy(
                self.read().filter(~is_expired),
                self._live()[0] + _VERSIONS_PER_GENERATION,
            )
            self._drop(old_partitions)

    def _fold(self, changes_df: DataFrame, live_versions: list[int]) -> None:
        snapshot_df = self._scan([(live_versions[0],)])
        deltas_df = self._scan([(v,) for v in live_versions[1:]])
        compacted_df = self.spark.sql(
            self._newest("{rows}"), rows=deltas_df.unionByName(changes_df)
        )
        # Keep the currently live versions for now, since readers may still be using them.
        obsolete_partitions = [
            (version,) for version in self.partitions() if version not in live_versions
        ]
        if 2 * deltas_df.count() < snapshot_df.count():
            self._write(compacted_df, live_versions[-1] + 1)
        else:
            unchanged_df = snapshot_df.join(compacted_df, self.keys, "left_anti")
            self._copy(
                compacted_df.filter("NOT is_deleted").unionByName(unchanged_df),
                live_versions[0] + _VERSIONS_PER_GENERATION,
            )
        self._drop(obsolete_partitions)

    def _copy(self, df: DataFrame, version: int) -> None:
        self._write(df.withColumn("is_deleted", lit(False)), version)

    def _write(self, df: DataFrame, version: int) -> None:
        df = self.in_buckets(df)
        sorted_df = df.withColumn("version", lit(version)).sortWithinPartitions(
            *self.keys
        )
        self._insert(sorted_df, overwrite=True)
        if version % _VERSIONS_PER_GENERATION == 0:
            self._register([(version,)])
        self.view.redefine(self._current(self.name))

    def _live(self) -> list[int]:
        """Return the latest snapshot version and the delta versions to apply on top of it."""
        versions = self.partitions()
        if not versions:
            return []
        latest = versions[-1]
        offset = versions[-1] % _VERSIONS_PER_GENERATION
        return sorted(
            {latest - offset, *range(latest - offset % self.FOLD_EVERY, latest + 1)}
        )

    def _current(self, source: str) -> str:
        columns = ", ".join(self.columns)
        keys = ", ".join(self.keys)
        snapshot_version, *delta_versions = self._live() or [-1]
        snapshot_sql = f"(SELECT * FROM {source} WHERE version = {snapshot_version})"
        if not delta_versions:
            return f"SELECT {columns} FROM {snapshot_sql}"
        deltas_sql = f"(SELECT * FROM {source} WHERE version IN ({', '.join(map(str, delta_versions))}))"
        latest_sql = (
            f"({self._newest(deltas_sql)})" if len(delta_versions) > 1 else deltas_sql
        )
        return (
            f"SELECT {columns} FROM {latest_sql} WHERE NOT is_deleted UNION ALL "
            f"SELECT {columns} FROM {snapshot_sql} ANTI JOIN {deltas_sql} USING ({keys})"
        )

    def _current_where(self, versions_df: DataFrame, condition: Column) -> DataFrame:
        snapshot_version, *delta_versions = self._live() or [-1]
        version = col("version")
        df = versions_df.filter(version.isin(snapshot_version, *delta_versions))
        if delta_versions:
            # A delta row that fails the condition must still supersede older rows with the same key.
            df = df.filter((version != snapshot_version) | condition)
            version_rank = rank().over(
                Window.partitionBy(*self.keys).orderBy(version.desc())
            )
            df = df.withColumn("age", version_rank).filter("age = 1 AND NOT is_deleted")
        return df.filter(condition).select(*self.columns)

    def _newest(self, source: str) -> str:
        rank_sql = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY version DESC)"
        return f"SELECT * EXCEPT (age) FROM (SELECT *, {rank_sql} AS age FROM {source}) WHERE age = 1"


class AssetTable:
    """Assets with their ``domains`` arrays, exposed in the catalog as the view ``name``.

    The arrays exist only in the view. Storage is normalized: ``rows`` holds the other columns and
    ``placements`` holds one row per asset and domain, so seeing a common library on a new site adds
    just one small row. A placement is known from its ``known_ts`` onward, or at all times if that
    is null.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        columns: Columns,
        buckets: int,
    ) -> None:
        def create_table(
            suffix: str, schema: Columns, keys: Sequence[str]
        ) -> KeyedTable:
            return KeyedTable(
                spark, name + suffix, location + suffix, schema, keys, None, buckets
            )

        asset_columns = {
            column: dtype for column, dtype in columns.items() if column != "domains"
        }
        self.spark = spark
        self.rows = create_table("_rows", asset_columns, ["asset_id", "kind"])
        self.placements = create_table("_domains", DATED_PLACEMENTS, list(PLACEMENTS))
        domains_expr = "coalesce(domains, array()) AS domains"
        self._statement = f"""
            SELECT {", ".join(column if column in asset_columns else domains_expr for column in columns)}
            FROM {{rows}} LEFT JOIN (
                SELECT asset_id, kind, sort_array(collect_list(domain)) AS domains
                FROM {{placements}} GROUP BY asset_id, kind
            ) USING (asset_id, kind)"""
        view_names = {
            "rows": self.rows.view.name,
            "placements": self.placements.view.name,
        }
        self.name = View(spark, name, self._statement.format(**view_names)).name

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, filtered by ``keys`` if given. Only ``domains`` scans placements."""
        tables = {
            "rows": self.rows.read(keys),
            "placements": self.placements.read(keys),
        }
        return self.spark.sql(self._statement, **tables)
