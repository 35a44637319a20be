"""Write pages to WARC archives and read them back, tolerating corruption.

Tasks stream the files directly, so the folder must be accessible to all executors and supported by
PyArrow: a mounted path, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import io
import logging
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from threatflow.llm.batches import SLICE_BYTES, iter_batch_slices, sanitize_text
from threatflow.llm.files import resolve_filesystem
from threatflow.llm.warc_format import Gap, Record, format_record, scan_records
from threatflow.operators.skew import skew_join
from threatflow.session import materialize, qualified_path

MIN_REVISIT_BYTES = 100
FILE_BYTES = 1 << 30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,18})\s*$", re.I | re.M
)
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "problem": pa.string(),
        "salvaged": pa.bool_(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    compress: bool = True,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row, and return each new file's ``path``, ``records`` and ``bytes``.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least
    ``MIN_REVISIT_BYTES`` are deduplicated: the one with the smallest ``page_id`` is stored as a
    response, and the others as revisits of it. Duplicate rows produce identical records, and a row
    with a null id is always a response. Spaces and control characters in a ``url`` are
    percent-encoded, and a missing URL becomes ``about:blank``. Other columns are ignored, and empty
    input produces an empty folder.

    Each file is renamed to its final name only once complete. Task retries are idempotent, writing
    the same bytes under the same names, and files from other calls are never overwritten.
    """
    folder = qualified_path(pages.sparkSession, folder)
    filesystem, directory = resolve_filesystem(folder)
    filesystem.create_dir(directory)
    payload = sanitize_text("html").cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    originals = (
        hashed_pages.where(octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    file_prefix = f"{captured_at:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:12]}"
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(page, date, compress)
            for batch in batches
            for batch_slice in iter_batch_slices(batch["payload"])
            for page in batch[batch_slice].to_pylist()
        )
        partition_id = TaskContext.get().partitionId()
        for file_index, first_record in zip(count(), records):
            name = f"{file_prefix}-{partition_id:05d}-{file_index:03d}.warc{'.gz' * compress}"
            file_stats = _write_file(
                folder, name, chain([first_record], records), file_bytes
            )
            yield pa.RecordBatch.from_pylist([file_stats])

    return materialize(
        skew_join(hashed_pages, originals, ["digest"], "left")
        .select(
            "page_id",
            sanitize_text("url").alias("url"),
            "payload",
            "digest",
            "original_id",
        )
        .sortWithinPartitions("page_id", "digest", "url")
        .mapInArrow(write_partition, "path string, records long, bytes long")
    )


def read_archives(spark: SparkSession, path: str, contents: bool = True) -> DataFrame:
    """Read the archives at a path or glob into one row per valid record or quarantined gap.

    Every row has the file's ``path`` and a byte range from ``start`` to ``end``. A gap has the
    failed check as its ``problem`` and nulls elsewhere, and logs a warning on the executor. A
    record has a null problem, and its header ``fields`` and ``payload`` unless ``contents`` is
    false. ``payload_bytes`` and the SHA-256 ``payload_digest`` are computed from the bytes read;
    for a revisit, they are the values it declares for the full payload. Records can be any size,
    but a ``payload`` too large for a Spark row is null. A record in or after a gap is flagged as
    ``salvaged``: it may be a copy embedded in the corrupt record, so its contents may be forged.

    Files can be uncompressed, gzipped per record or as a whole, or any mixture. Each is streamed by
    one task, since only a scan from the start can distinguish a record from an embedded copy of
    one. A corrupt gzip member is a gap, but records before the corruption are still returned, with
    the gap's ``start`` and ``end``, if their block digests match. An empty file produces no rows.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path in batch["path"].to_pylist():
                for row in _read_file(file_path, contents):
                    rows.append(row)
                    buffered_bytes += (
                        512 + len(row.get("payload") or b"") + len(row.get("url") or "")
                    )
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)

    # Select only the path, so Spark lists the files and bin-packs them by size without reading them.
    files = spark.read.format("binaryFile").load(path).select("path")
    return files.mapInArrow(read_partition, from_arrow_schema(_ENTRY_SCHEMA))


def resolve_revisits(entries: DataFrame) -> DataFrame:
    """Return the records in ``entries``, with each revisit joined to the response it refers to.

    A revisit gets the response's ``payload``, and the response's page id as ``refers_to``. Both are
    null if the response is missing, for example because it was lost in a gap. A salvaged response
    is used only if there is no other.
    """
    records = materialize(entries.where("problem IS NULL").drop("problem"))
    responses = (
        records.where("record_type = 'response'")
        .groupBy(col("record_id").alias("refers_to_id"))
        .agg(expr("min_by((page_id, payload), salvaged) AS response"))
        .selectExpr("refers_to_id", "response.page_id AS refers_to", "response.payload")
    )
    revisits = records.where("record_type = 'revisit'").drop("payload")
    return records.where("record_type != 'revisit'").unionByName(
        skew_join(revisits, responses, ["refers_to_id"], "left"),
        allowMissingColumns=True,
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _format_page_record(page: dict[str, Any], date: str, compress: bool) -> bytes:
    page_id = page["page_id"]
    original_id = page["original_id"]
    digest = page["digest"]
    is_revisit = None not in (page_id, original_id) and page_id != original_id
    url = re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    )
    body = b"" if is_revisit else page["payload"]
    return format_record(fields, headers.encode() + body, compress)


def _write_file(
    folder: str, name: str, records: Iterator[bytes], target_bytes: int
) -> dict[str, Any]:
    """Write records to a hidden temp file until it reaches ``target_bytes``, then rename it."""
    filesystem, directory = resolve_filesystem(folder)
    temp_path = f"{directory}/_{name}.{uuid.uuid4().hex}"
    n_records = size = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        while size < target_bytes and (record := next(records, None)):
            n_records, size = n_records + 1, size + file.write(record)
    filesystem.move(temp_path, f"{directory}/{name}")
    return {"path": f"{folder}/{name}", "records": n_records, "bytes": size}


def _read_file(path: str, contents: bool) -> Iterator[dict[str, Any]]:
    filesystem, location = resolve_filesystem(path)
    with io.BufferedReader(filesystem.open_input_file(location), 1 << 20) as file:
        for entry in scan_records(file, payloads=contents):
            row = {"path": path, "start": entry.start, "end": entry.end}
            if isinstance(entry, Gap):
                logging.getLogger(__name__).warning(
                    "%s: bytes %d to %d: %s", path, *entry
                )
                yield row | {"problem": entry.problem}
            elif contents:
                yield row | _record_to_row(entry) | {
                    "fields": entry.fields,
                    "payload": entry.payload,
                }
            else:
                yield row | _record_to_row(entry)


def _record_to_row(record: Record) -> dict[str, Any]:
    fields = record.fields
    size = record.payload_bytes
    digest = record.payload_digest
    if fields["warc-type"] == "revisit":
        size_match = _CONTENT_LENGTH_PATTERN.search(record.http_headers)
        digest_match = re.fullmatch(
            "sha256:([0-9a-f]{64})", fields.get("warc-payload-digest", "")
        )
        size = size_match and int(size_match[1])
        digest = digest_match and digest_match[1]
    page_id = re.fullmatch("-?[0-9]{1,19}", fields.get("page-id", ""))
    return {
        "salvaged": record.salvaged,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_id": fields.get("warc-refers-to"),
        "page_id": (
            int(page_id[0]) if page_id and -(2**63) <= int(page_id[0]) < 2**63 else None
        ),
        "url": fields.get("warc-target-uri"),
        "payload_bytes": size,
        "payload_digest": digest,
    }
