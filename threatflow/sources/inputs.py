"""Read-only input tables for the jobs."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from threatflow.session import has_glob_match, is_file, escape_glob, qualified_path
from threatflow.sources.schemas import INPUTS, to_ddl

CATALOG_PREFIX = "catalog:"

VIEWS = "raw_domains_views"
SMS = "raw_sms"
DIM_IMAGES = "dim_images"
DIM_SCRIPTS = "dim_scripts"
VERDICTS = "asset_verdicts"
LABELS = "asset_labels"
FETCHES = "asset_fetches"
SHORT_LINKS = "short_links"
BRANDS = "protected_brands"
CYCLE_RUNS = "cycle_runs"
IMAGE_PIXELS = "image_pixels"
LOGOS = "brand_logos"


class InputError(ValueError):
    """Raised when an input table fails validation before a run."""


@dataclass(frozen=True)
class Inputs:
    """Locates and reads the input tables.

    Attributes:
        folder: a directory containing each table as ``<table>.parquet`` (a file or a directory),
            or ``catalog:<database>`` for tables in the Spark catalog. Catalog tables may use any
            format, except that views, messages and verdicts are validated file by file and must
            be Parquet or ORC.
        paths: per-table path overrides for tables stored elsewhere.
    """

    spark: SparkSession
    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return self.paths.get(table, f"{self.folder}/{table}.parquet")

    def storage(self, table: str) -> tuple[str, str]:
        """Return the table's fully qualified path and file format."""
        if path_and_format := self.columnar_files(table):
            return path_and_format
        raise InputError(
            f"{self._catalog_name(table)} is not a table of Parquet or ORC files"
        )

    def columnar_files(self, table: str) -> tuple[str, str] | None:
        """Like :meth:`storage`, but return None if the table is neither Parquet nor ORC."""
        name = self._catalog_name(table)
        if name is None:
            return qualified_path(self.spark, self.path(table)), "parquet"
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        )
        provider_and_serde = (
            f"{metadata.get('provider')} {metadata.get('serde_library')}".lower()
        )
        for file_format in ("parquet", "orc"):
            if file_format in provider_and_serde:
                return qualified_path(self.spark, metadata["location"]), file_format
        return None

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema."""
        if name := self._catalog_name(table):
            return _cast_to_input_schema(self.spark.table(name), table)
        df = self.spark.read.schema(to_ddl(INPUTS[table])).parquet(self.path(table))
        return df.select(*INPUTS[table])

    def read_as_stored(self, table: str) -> DataFrame:
        """Read the table with its stored schema instead of the declared one."""
        name = self._catalog_name(table)
        return (
            self.spark.table(name)
            if name
            else self.spark.read.parquet(self.path(table))
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream with its declared schema, oldest files first."""
        # By default, Spark ignores new files that are over a week older than the newest file.
        reader = self.spark.readStream.option("maxFileAge", "100000d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if name := self._catalog_name(table):
            return _cast_to_input_schema(reader.table(name), table)
        path = self.path(table)
        # The file source accepts a plain path only for a directory; a single file needs a glob.
        if is_file(self.spark, path):
            parent_dir, _, filename = path.rpartition("/")
            path = f"{parent_dir}/{{{filename}}}"
        return reader.schema(to_ddl(INPUTS[table])).parquet(path).select(*INPUTS[table])

    def require(self, table: str, may_be_empty: bool = False) -> DataFrame:
        """Like :meth:`read`, but raise :class:`InputError` on missing columns or an empty table.

        With a declared schema, a missing column is read as nulls, so a job would otherwise
        overwrite valid rows with incorrect ones.
        """
        raw_df = self.read_as_stored(table)
        missing_columns = [name for name in INPUTS[table] if name not in raw_df.columns]
        if missing_columns:
            raise InputError(f"{table} lacks the columns {', '.join(missing_columns)}")
        if not may_be_empty and raw_df.isEmpty():
            raise InputError(f"{table} has no rows")
        return self.read(table)

    def is_partitioned_by(self, table: str, column: str) -> bool:
        if name := self._catalog_name(table):
            catalog_columns = self.spark.catalog.listColumns(name)
            return any(
                col.isPartition and col.name == column for col in catalog_columns
            )
        return has_glob_match(self.spark, f"{escape_glob(self.path(table))}/{column}=*")

    def _catalog_name(self, table: str) -> str | None:
        in_catalog = self.folder.startswith(CATALOG_PREFIX) and table not in self.paths
        return (
            f"{self.folder.removeprefix(CATALOG_PREFIX)}.{table}"
            if in_catalog
            else None
        )


def _cast_to_input_schema(df: DataFrame, table: str) -> DataFrame:
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in INPUTS[table].items())
    )
