"""List the landing files of an input table and validate each file individually.

A feed with one directory per day, named like ``delivery_date=2024-01-30`` or by its ``view_date``,
can be listed one date at a time. All other files are assigned the date :data:`UNDATED`.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Set
from datetime import date
from functools import cached_property, reduce
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    concat_ws,
    count,
    expr,
    first,
    lit,
    unix_millis,
)
from pyspark.sql.types import StructType

from threatflow.session import (
    get_file_status,
    list_folder_mtimes,
    has_glob_match,
    is_file,
    largest_row_group,
    escape_glob,
    create_local_df,
    materialize,
)
from threatflow.sources.inputs import InputError, Inputs
from threatflow.sources.schemas import INPUTS, to_ddl

UNDATED = date(1970, 1, 1)
SOUND = "loaded"
FAULTS = ("unreadable", "missing_column", "empty")

_DATED_FOLDER = re.compile(r"(?:delivery|view)_date=(\d{4}-\d\d-\d\d)")
# Unlike object stores, these file systems update a directory's mtime when its entries change.
_TRUE_FOLDERS = ("file:", "hdfs:", "viewfs:")
# Sentinel defaults for detecting missing columns, which Spark fills with their default value.
# No real column contains only its sentinel, except possibly a boolean. A boolean therefore counts
# as missing only if it also reads as all false when the default is false.
_ABSENT = {
    "boolean": "true",
    "string": "'<this file has no such column>'",
    "array<string>": "array('<this file has no such column>')",
    "bigint": "-9123456789012345678L",
    "double": "-9.123456789e300D",
    "timestamp": "TIMESTAMP '9876-05-04 03:02:01.123456Z'",
    "date": "DATE '9876-05-04'",
}
# A well-formed file with no rows contains only a footer and is far smaller than this limit.
_MAX_EMPTY_BYTES = 256 << 10


class LandingFolder(NamedTuple):
    """The paths to list for one date, with their latest mtime if the storage provides one."""

    paths: list[str]
    changed_ms: int | None = None


class LandingTable:
    """File-level access to one input table. Directory listings are cached per instance.

    Each file is identified by its URI (``source_file``). Its ``stamp``, made of its size and
    modification time, changes when the file is replaced.
    """

    def __init__(self, inputs: Inputs, table: str) -> None:
        self.spark = inputs.spark
        self.columns = INPUTS[table]
        self._root, self._format = inputs.storage(table)
        self._names: dict[date, set[str]] = {}

    @cached_property
    def folders(self) -> dict[date, LandingFolder]:
        if not has_glob_match(self.spark, f"{escape_glob(self._root)}/*_date=*"):
            return {UNDATED: LandingFolder([self._root])}
        paths_by_date = defaultdict(list)
        mtimes = defaultdict(int)
        for name, mtime_ms in list_folder_mtimes(self.spark, self._root).items():
            if not name.startswith(("_", ".")):
                paths_by_date[_parse_folder_date(name)].append(f"{self._root}/{name}")
                mtimes[_parse_folder_date(name)] = max(
                    mtimes[_parse_folder_date(name)], mtime_ms
                )
        has_mtimes = self._root.startswith(_TRUE_FOLDERS)
        return {
            day: LandingFolder(paths, mtimes[day] if has_mtimes else None)
            for day, paths in paths_by_date.items()
        }

    def folder_stamps(self, listed_days: Collection[date]) -> dict[date, int | None]:
        """Return the mtimes of the dated directories, as captured before they were listed.

        A directory with nested files maps to ``None``, since its mtime misses changes to them.
        """
        return {
            day: (
                None
                if any(map(self._is_nested, self._names[day]))
                else folder.changed_ms
            )
            for day, folder in self.folders.items()
            if day in listed_days and day != UNDATED
        }

    def listing(self, days: Collection[date]) -> DataFrame:
        """Return ``source_file``, ``delivery_date`` and ``stamp`` for each file of the given dates."""
        folders = (self.folders[day] for day in days if day in self.folders)
        paths = [escape_glob(path) for folder in folders for path in folder.paths]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        file_dates = [
            (uri, self.date_of(uri))
            for uri in map(_normalize_uri, files_df.inputFiles())
        ]
        self._names |= {day: set() for day in days}
        for uri, day in file_dates:
            self._names[day].add(uri)
        # Spark's scan skips zero-byte files, but inputFiles() still includes them.
        listing_df = create_local_df(
            self.spark, "source_file string, delivery_date date", file_dates
        )
        stamps_df = files_df.select(
            _source_file_column(), _file_stamp_column()
        ).coalesce(len(file_dates) // 1000 + 1)
        return (
            listing_df.unionByName(stamps_df, allowMissingColumns=True)
            .groupBy("source_file")
            .agg(F.max("delivery_date"), expr("coalesce(max(stamp), '')"))
            .toDF("source_file", "delivery_date", "stamp")
        )

    def all_files(self) -> set[str]:
        self._list_once(self.folders.keys())
        return set().union(*self._names.values())

    def has_files_besides(self, files: frozenset[str]) -> bool:
        return any(day_files - files for day_files in self._names.values()) or bool(
            self.all_files() - files
        )

    def existing(self, files: Collection[str]) -> set[str]:
        """Return the subset of ``files`` that still exist."""
        self._list_once(set(map(self.date_of, files)))
        return {file for file in files if file in self._names[self.date_of(file)]}

    def date_of(self, file: str) -> date:
        return _parse_folder_date(self._steps_to(file)[0])

    def stamp_of(self, file: str) -> str | None:
        """Return the file's stamp, or ``None`` if the file no longer exists."""
        if (status := get_file_status(self.spark, unquote(file))) is None:
            return None
        return "{} {}".format(*status) if status[0] else ""

    def largest_row_group(self, file: str) -> int:
        """Return the row count of a valid file's largest row group, or 0 for non-Parquet formats."""
        return (
            largest_row_group(self.spark, unquote(file))
            if self._format == "parquet"
            else 0
        )

    def read(self, files: Collection[str]) -> DataFrame:
        """Read the files with the declared schema and add a ``source_file`` column."""
        return self._scan(files, StructType.fromDDL(to_ddl(self.columns)))

    def read_columns(
        self, files: Collection[str], column_names: Collection[str]
    ) -> DataFrame:
        """Read only the given columns from the files. Other columns are not decoded."""
        return self._scan(files, StructType.fromDDL(to_ddl(self.columns))).select(
            *column_names
        )

    def inspect(self, files: Collection[str], *extra_aggs: Column) -> DataFrame:
        """Fully decode each file and return its ``outcome``, ``cause`` and ``row_count``.

        An invalid file's outcome is ``unreadable``, ``missing_column`` or ``empty``. A column type
        mismatch counts as unreadable. Null values are allowed. The result is materialized.
        """
        defaults = {name: _ABSENT[dtype] for name, dtype in self.columns.items()}
        by_file = self._by_file(files, defaults)
        decoded_df = by_file.agg(
            count("*").alias("row_count"), _default_only_columns(defaults), *extra_aggs
        )
        if bool_defaults := {
            name: "false" for name, dtype in self.columns.items() if dtype == "boolean"
        }:
            all_false_df = self._by_file(files, bool_defaults).agg(
                _default_only_columns(bool_defaults).alias("all_false")
            )
            present_bool_columns = array_except(lit(list(bool_defaults)), "all_false")
            decoded_df = decoded_df.join(all_false_df, "source_file")
            decoded_df = decoded_df.withColumn(
                "lacking", array_except("lacking", present_bool_columns)
            )
        decoded_df = decoded_df.withColumn("lacking", array_join("lacking", ", ")).drop(
            "all_false"
        )
        # A count-only query reads just the footer, so it includes the rows after a corrupt page.
        footer_counts_df = by_file.agg(count("*").alias("promised"))
        files_df = create_local_df(self.spark, "source_file string", zip(files))
        stats_df = materialize(
            _full_join_by_source_file(files_df, decoded_df, footer_counts_df)
        )
        files_without_rows = [
            row.source_file for row in stats_df.filter("promised IS NULL").collect()
        ]
        stats_df = stats_df.withColumn("error", lit(None).cast("string"))
        if files_without_rows:
            stats_df = materialize(
                _full_join_by_source_file(stats_df, self._footers(files_without_rows))
            )
        outcome_and_cause = expr(f"""CASE
                WHEN promised IS NULL THEN array('unreadable', coalesce(error, 'has no footer'))
                WHEN promised != coalesce(row_count, 0) THEN array('unreadable', format_string(
                    'only %d of %d rows can be decoded', coalesce(row_count, 0), promised))
                WHEN lacking != '' THEN array('missing_column', 'lacks the columns ' || lacking)
                WHEN promised = 0 THEN array('empty', 'has no rows')
                ELSE array('{SOUND}', NULL) END""")
        result_df = stats_df.withColumns(
            {"outcome": outcome_and_cause[0], "cause": outcome_and_cause[1]}
        )
        return result_df.fillna({"row_count": 0}).drop("promised", "lacking", "error")

    def _by_file(
        self, files: Collection[str], defaults: Mapping[str, str]
    ) -> GroupedData:
        """Group the decodable rows by source file, filling missing columns with ``defaults``."""
        schema = StructType.fromDDL(to_ddl(self.columns))
        for name, default in defaults.items():
            schema[name].metadata = {"EXISTS_DEFAULT": default}
        return self._scan(files, schema, ignoreCorruptFiles=True).groupBy("source_file")

    def _list_once(self, days: Set[date]) -> None:
        if unlisted_days := days - self._names.keys():
            self.listing(unlisted_days)

    def _steps_to(self, file: str) -> list[str]:
        return unquote(file).removeprefix(f"{self._root}/").split("/")

    def _is_nested(self, file: str) -> bool:
        return len(self._steps_to(file)) > 2

    def _footers(self, files: Collection[str]) -> DataFrame:
        """Return the footer metadata or read error of each file up to ``_MAX_EMPTY_BYTES`` in size."""
        binary_df = self.spark.read.load(
            [escape_glob(unquote(file)) for file in files], "binaryFile"
        )
        small_files_df = binary_df.filter(col("length") <= _MAX_EMPTY_BYTES).select(
            _source_file_column(), "content"
        )
        footer_rows = [
            (uri, *self._footer(content))
            for uri, content in small_files_df.toLocalIterator()
        ]
        schema = "source_file string, promised bigint, lacking string, error string"
        return create_local_df(self.spark, schema, footer_rows)

    def _footer(self, content: bytes) -> tuple[int | None, str | None, str | None]:
        file_format = (
            ds.OrcFileFormat() if self._format == "orc" else ds.ParquetFileFormat()
        )
        try:
            fragment = file_format.make_fragment(pa.py_buffer(content))
            file_columns = {name.lower() for name in fragment.physical_schema.names}
            return (
                fragment.count_rows(),
                ", ".join(c for c in self.columns if c not in file_columns),
                None,
            )
        except (OSError, ValueError, pa.ArrowException) as error:
            return None, None, str(error)

    def _scan(
        self, files: Iterable[str], schema: StructType, **options: bool
    ) -> DataFrame:
        base_path = (
            self._root.rpartition("/")[0]
            if is_file(self.spark, self._root)
            else self._root
        )
        # All files in a single scan must share the same partition directory layout.
        paths_by_layout = defaultdict(list)
        for path in map(unquote, sorted(files)):
            paths_by_layout[tuple(re.findall("/([^/=]+)=[^/]*(?=/)", path))].append(
                escape_glob(path)
            )
        scans = [
            self.spark.read.load(
                paths, self._format, schema, basePath=base_path, **options
            ).select(*self.columns, _source_file_column())
            for paths in paths_by_layout.values()
        ]
        if not scans:
            return create_local_df(
                self.spark, f"{to_ddl(self.columns)}, source_file string", []
            )
        return reduce(DataFrame.union, scans)


def read_validated_table(inputs: Inputs, table: str) -> DataFrame:
    """Read a table that must be complete to be usable, such as a dimension. It may be empty.

    Spark infers a table's schema from just one of its files, so every file is validated here.
    Raises ``InputError`` listing the files that are unreadable or missing a column.
    """
    df = inputs.read(table)
    if len(df.inputFiles()) <= 1 or not inputs.columnar_files(table):
        return inputs.require(table, may_be_empty=True)
    landing = LandingTable(inputs, table)
    invalid_df = landing.inspect(landing.all_files()).filter(
        ~col("outcome").isin(SOUND, "empty")
    )
    if errors := sorted(
        f"{row.source_file}: {row.cause}" for row in invalid_df.collect()
    ):
        raise InputError(f"{table} has faulty files: {'; '.join(errors)}")
    return df


def _default_only_columns(defaults: Mapping[str, str]) -> Column:
    """Build the ``lacking`` aggregate, which lists the columns that contain only their default."""
    name_exprs = (
        f"if(bool_and({name} <=> {defaults[name]}), '{name}', NULL)"
        for name in defaults
    )
    return expr(f"array_compact(array({', '.join(name_exprs)}))").alias("lacking")


def _full_join_by_source_file(*tables: DataFrame) -> DataFrame:
    """Full outer join DataFrames that have one row per ``source_file``, using a single shuffle."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    aggs = (first(name, ignorenulls=True).alias(name) for name in union_df.columns[1:])
    return union_df.groupBy("source_file").agg(*aggs)


def _parse_folder_date(folder: str) -> date:
    date_match = _DATED_FOLDER.fullmatch(folder)
    return date.fromisoformat(date_match[1]) if date_match else UNDATED


def _normalize_uri(uri: str) -> str:
    return uri.replace(":///", ":/", 1)


def _source_file_column() -> Column:
    return col("_metadata.file_path").alias("source_file")


def _file_stamp_column() -> Column:
    mtime_ms = unix_millis("_metadata.file_modification_time")
    return concat_ws(" ", "_metadata.file_size", mtime_ms).alias("stamp")
