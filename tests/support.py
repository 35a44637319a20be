"""Helpers for building small test tables and comparing results. All test rows are synthetic."""

from __future__ import annotations

import hashlib
import math
import os
import random
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from threatflow import Warehouse
from threatflow.queries.common import Dataset
from threatflow.sources import schemas

T = datetime(2024, 1, 30, 12, 10, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

Record = Mapping[str, Any]

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def sha256_hex(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def view(
    domain, view_ts, user_id=1, html=None, ingest_ts=None, view_date=None
) -> Record:
    ingest_ts = ingest_ts or view_ts or T
    return {
        "domain": domain,
        "view_ts": view_ts,
        "user_id": user_id,
        "view_date": view_date or (view_ts or ingest_ts).date(),
        "html": html,
        "ingest_ts": ingest_ts,
    }


def message(sms_id, raw_text, received_ts=T - MINUTE, user_id=1) -> Record:
    return {
        "sms_id": sms_id,
        "received_ts": received_ts,
        "user_id": user_id,
        "raw_text": raw_text,
    }


def _make_assessment_record(score, domains) -> Record:
    is_suspicious = None if score is None else score >= 0.5
    return {
        "threat_score": score,
        "is_suspicious": is_suspicious,
        "domains": domains,
        "first_seen_ts": T - 2 * DAY,
        "assessed_ts": T - DAY,
    }


def image(url, score, domains, **overrides) -> Record:
    return {
        "image_id": sha256_hex(url),
        "image_url": url,
        **_make_assessment_record(score, domains),
        **overrides,
    }


def script(ref, score, domains, is_inline=False, **overrides) -> Record:
    id_fields = {
        "script_id": sha256_hex(ref),
        "script_ref": ref,
        "is_inline": is_inline,
    }
    return {**id_fields, **_make_assessment_record(score, domains), **overrides}


def verdict(verdict_id, kind, ref, score, assessed_ts, **overrides) -> Record:
    return {
        "verdict_id": verdict_id,
        "asset_id": sha256_hex(ref),
        "kind": kind,
        "threat_score": score,
        "is_suspicious": None if score is None else score >= 0.5,
        "model_version": "m1",
        "assessed_ts": assessed_ts,
        **overrides,
    }


def fetch(fetch_id, url, payload, fetched_ts=T - HOUR, http_status=200) -> Record:
    response = {"http_status": http_status, "payload": payload}
    return {"fetch_id": fetch_id, "url": url, "fetched_ts": fetched_ts, **response}


def picture(seed: int, scale: int = 1, channels: int = 1, fade: int = 1) -> Record:
    """Build an image of 8x8 seeded random grey cells, each ``scale`` pixels wide."""
    shades = random.Random(seed).randbytes(64)
    side = 8 * scale
    pixels = (
        shades[y // scale * 8 + x // scale] // fade
        for y in range(side)
        for x in range(side)
    )
    data = bytes(shade for shade in pixels for _ in range(channels))
    return {"width": side, "height": side, "channels": channels, "pixels": data}


def arrow_table(columns: schemas.Columns, records: Iterable[Record]) -> pa.Table:
    schema = pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in columns.items())
    return pa.Table.from_pylist(list(records), schema)


def make_df(
    spark: SparkSession, columns: schemas.Columns, records: Iterable[Record]
) -> DataFrame:
    """Create a DataFrame from the records, filling missing columns with null."""
    return spark.createDataFrame(arrow_table(columns, records))


def write_inputs(input_dir: Path, **tables: Iterable[Record]) -> str:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in schemas.INPUTS.items():
        pq.write_table(
            arrow_table(columns, tables.pop(name, ())), input_dir / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(input_dir)


class FileFeed:
    """A streaming file source for one table. Each delivered file becomes one micro-batch."""

    def __init__(
        self, spark: SparkSession, root: Path, table: str, input_dir: str = ""
    ) -> None:
        self.folder = root / table
        self.table = table
        self.delivered = 0
        self.inputs = Dataset(spark, input_dir, {table: str(self.folder)})
        self.folder.mkdir()

    def deliver(self, *batches: list[Record] | pa.Table) -> None:
        for batch in batches:
            self.delivered += 1
            path = self.folder / f"{self.delivered}.parquet"
            columns = schemas.INPUTS[self.table]
            pq.write_table(
                arrow_table(columns, batch) if isinstance(batch, list) else batch, path
            )
            os.utime(path, (self.delivered, self.delivered))

    def stream(self) -> DataFrame:
        return self.inputs.stream(self.table, files_per_batch=1)


def list_parquet_files(location: str) -> set[Path]:
    return set(Path(location).rglob("*.parquet"))


def count_parquet_rows(files: Iterable[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse location, simulating a new process without a metastore."""
    return Warehouse(
        warehouse.spark, warehouse.location, f"reopened_{uuid.uuid4().hex}"
    )


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_sql(input_dir: Path | str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``input_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in schemas.INPUTS:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the result as sorted tuples, nulls first, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    arrays = [
        (
            column.cast(ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in (table.select(columns) if columns else table).columns
    ]
    return sorted(zip(*(column.to_pylist() for column in arrays)), key=_sort_key)


def _sort_key(value: Any) -> Any:
    if isinstance(value, (tuple, list)):
        return (1, [_sort_key(item) for item in value])
    return (0,) if value is None else (1, value)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _schema_signature(actual) == _schema_signature(expected)
    for got, wanted in zip(rows(actual), rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"[
            :2000
        ]
    assert actual.num_rows == expected.num_rows


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {normalize_type(dtype.value_type)}"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
