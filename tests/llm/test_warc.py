"""Tests for WARC writing and corruption recovery, using synthetic pages and injected corruption."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
import zlib
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import table, add_conflicting_columns
from tests.support import T, rows, sha256_hex
from threatflow.llm import warc, warc_format
from threatflow.llm.warc_format import Gap, Record, format_record, scan_records

LARGE_TEXT = "é" * 50
BAD_DIGEST_HEADERS = {"WARC-Type": "response", "WARC-Payload-Digest": "md5:0"}


def record(number, compress=False, block=None, **overrides):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": number,
        "WARC-Date": "2024-01-30",
    }
    block = random.Random(number).randbytes(300) if block is None else block
    return format_record(fields | overrides, block, compress)


def name_of(entry):
    return entry.problem if isinstance(entry, Gap) else entry.fields["warc-record-id"]


def salvaged(data):
    entries = list(scan_records(io.BytesIO(data)))
    spans = sorted({(entry.start, entry.end) for entry in entries})
    assert spans == list(pairwise([0, *(end for _, end in spans)]))
    assert (spans[-1][1] if spans else 0) == len(data)
    return list(map(name_of, entries))


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"junk WARC/1.1\r\n\x1f\x8b\x08 more junk", "no_version_line"),
        (record(2).replace(b"WARC-Date:", b"WARC Date "), "bad_header"),
        (record(2).replace(b"Length: 300", b"Length: -30"), "bad_header"),
        (record(2).replace(b"Length: 300", b"Length: 999999"), "truncated"),
        (record(2)[:-100], "bad_length"),
        (record(2)[:-9] + b"wrong\r\n\r\n", "bad_block_digest"),
        (record(2, **BAD_DIGEST_HEADERS), "bad_payload_digest"),
        (record(2, True)[:-8] + bytes(8), "bad_gzip"),
        (gzip.compress(b"no record"), "no_version_line"),
        (gzip.compress(b""), "empty_member"),
        (bytes(16 * 1024 - 3), "no_version_line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
@pytest.mark.parametrize("compress", [False, True])
def test_validation_failure_quarantines_only_corrupt_bytes(damaged, problem, compress):
    before = record(1, compress)
    after = record(3, compress)
    assert salvaged(before + damaged + after) == ["1", problem, "3"]
    gap = list(scan_records(io.BytesIO(before + damaged + after)))[1]
    assert (gap.start, gap.end) == (len(before), len(before) + len(damaged))


@settings(max_examples=400, deadline=None)
@given(
    st.booleans(), st.integers(0, 2_500), st.integers(0, 900), st.binary(max_size=40)
)
def test_recovers_intact_records_after_any_splice(compress, start, removed, inserted):
    records = [record(number, compress) for number in range(6)]
    archive = b"".join(records)
    corrupted = archive[:start] + inserted + archive[start + removed :]
    spans = pairwise(accumulate(map(len, records), initial=0))
    intact_ids = {
        str(n) for n, (a, b) in enumerate(spans) if b <= start or a >= start + removed
    }
    assert intact_ids <= set(salvaged(corrupted))
    entries = scan_records(io.BytesIO(corrupted))
    payloads = {entry.payload for entry in entries if isinstance(entry, Record)}
    assert payloads <= {random.Random(number).randbytes(300) for number in range(6)}


def test_parses_third_party_format_variants():
    digest = base64.b32encode(hashlib.sha1(b"abc").digest())
    third_party_record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: folded\r\n\tline\r\n"
        b"WARC-Date: 2024\r\n"
        b"WARC-Block-Digest: SHA1:"
        + digest
        + b"\r\nContent-Length:3\r\n\r\nabc\r\n\r\n"
    )
    assert salvaged(gzip.compress(third_party_record + b"?" + record(2))) == [
        "folded line",
        "no_version_line",
        "2",
    ]
    assert salvaged(record(1, block=record(2) + record(3, True))) == ["1"]
    assert salvaged(record(1, True) + record(2, True)[:-1]) == ["1", "truncated"]
    assert salvaged(b"") == []


@pytest.mark.parametrize("compress", [False, True])
def test_oversized_payload_is_validated_and_measured_in_bounded_memory(
    monkeypatch, compress
):
    monkeypatch.setattr(warc_format, "MAX_PAYLOAD_BYTES", 1_000)
    payload = random.Random(1).randbytes(24 << 20)
    data = (
        record(1, block=payload)
        + record(2, block=payload)[:-9]
        + b"wrong\r\n\r\n"
        + record(3)
    )
    file = io.BytesIO(gzip.compress(data, compresslevel=0) if compress else data)
    tracemalloc.start()
    try:
        first, gap, last = scan_records(file)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert first.payload is None
    assert (first.payload_bytes, first.payload_digest) == (
        len(payload),
        sha256_hex(payload),
    )
    assert gap.problem == "bad_block_digest" and len(last.payload) == 300
    assert peak < len(payload) / 4


def test_http_header_terminator_can_span_chunks(monkeypatch):
    message = b"HTTP/1.1 200\r\n\r\na\r\n\r\nb"
    http_record = record(1, block=message, **{"Content-Type": "application/http"})
    for chunk_bytes in range(1, 20):
        monkeypatch.setattr(warc_format, "_BLOCK_PIECE_BYTES", chunk_bytes)
        (parsed,) = scan_records(io.BytesIO(http_record))
        assert (parsed.http_headers, parsed.payload) == (b"HTTP/1.1 200", b"a\r\n\r\nb")


def test_record_nested_in_corrupt_record_is_marked_salvaged():
    outer = record(2, block=record("forged")).replace(b"WARC-Date:", b"WARC Date ", 1)
    entries = scan_records(io.BytesIO(record(1) + outer + record(3)))
    flags = {
        name_of(entry): entry.salvaged for entry in entries if isinstance(entry, Record)
    }
    assert flags == {"1": False, "forged": True, "3": True}


def test_single_member_gzip_is_streamed_in_bounded_memory():
    block = random.Random(1).randbytes(100_000)
    parts = [record(number, block=block) for number in range(200)]
    parts.insert(150, bytes(20 << 20))
    archive = gzip.compress(b"".join(parts), compresslevel=0)
    tracemalloc.start()
    try:
        names = list(map(name_of, scan_records(io.BytesIO(archive))))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert names == [
        *map(str, range(150)),
        "no_version_line",
        *map(str, range(150, 200)),
    ]
    assert peak < len(archive) / 4


def make_truncated_gzip_member(content):
    compressor = zlib.compressobj(wbits=31)
    return compressor.compress(content) + compressor.flush(zlib.Z_SYNC_FLUSH)


def test_recovers_digest_verified_records_before_gzip_member_corruption():
    one, two, three, four = (
        record(number, block=b"text " * 99) for number in range(1, 5)
    )
    truncated = make_truncated_gzip_member(one + two + three[:-50])
    assert salvaged(truncated) == ["1", "2", "truncated"]
    assert salvaged(truncated + b"\xff" + record(5, True)) == [
        "1",
        "2",
        "bad_gzip",
        "5",
    ]
    assert salvaged(truncated + b"\xff" + make_truncated_gzip_member(four + b"W")) == [
        "1",
        "2",
        "4",
        "bad_gzip",
    ]
    assert salvaged(gzip.compress(one + two + three)[:-8] + bytes(8)) == [
        "1",
        "2",
        "bad_gzip",
    ]
    no_digest = one.replace(b"WARC-Block-Digest", b"Comment")
    assert salvaged(make_truncated_gzip_member(no_digest + two + three[:-50])) == [
        "2",
        "truncated",
    ]


@settings(max_examples=300, deadline=None)
@given(st.sampled_from([0, 6]), st.integers(0, 3_000))
def test_truncated_single_member_gzip_yields_each_preceding_record_once(level, offset):
    records = [record(number) for number in range(6)]
    truncated = gzip.compress(b"".join(records), level)[:offset]
    readable_bytes = len(zlib.decompressobj(wbits=31).decompress(truncated))
    record_ids = [name for name in salvaged(truncated) if name.isdigit()]
    assert record_ids == list(map(str, range(len(record_ids))))
    assert len(record_ids) >= sum(
        end < readable_bytes for end in accumulate(map(len, records))
    )


@pytest.mark.parametrize("compress", [False, True])
def test_pages_round_trip_losslessly(spark, tmp_path, compress):
    long_html = "".join(random.Random(1).choices("abc\r\n\N{PILE OF POO}", k=3_000_000))
    pages = [
        (5, "https://a.test/x y\r\nWARC-Type: z", LARGE_TEXT),
        (3, None, LARGE_TEXT),
        (3, None, LARGE_TEXT),
        (None, "", LARGE_TEXT),
        (6, "u", LARGE_TEXT[1:] + "e"),
        (7, "u", LARGE_TEXT[1:] + "e"),
        (8, "u", None),
        (9, "u" * (17 << 20), ""),
        (-(2**63), "u", long_html),
    ]
    output_dir = str(tmp_path / "with space")
    source_df = add_conflicting_columns(table(spark, "pages", pages))
    files_df = warc.write_archives(source_df, output_dir, T, compress, file_bytes=1_000)
    assert (
        sum(count for (count,) in rows(files_df, "records"))
        == len(pages)
        > files_df.count()
        > 1
    )

    records_df = warc.resolve_revisits(warc.read_archives(spark, output_dir))
    columns = ("page_id", "payload", "payload_bytes", "payload_digest", "refers_to")
    assert sorted(rows(records_df, *columns), key=str) == sorted(
        (
            (
                page_id,
                payload,
                len(payload),
                sha256_hex(payload),
                3 if page_id == 5 else None,
            )
            for page_id, _, html in pages
            for payload in [(html or "").encode()]
        ),
        key=str,
    )
    assert rows(records_df.filter("record_type = 'revisit'"), "url") == [
        ("https://a.test/x%20y%0D%0AWARC-Type:%20z",)
    ]


def test_corrupt_archive_reports_gap_and_leaves_revisit_unresolved(spark, tmp_path):
    pages_df = table(
        spark, "pages", [(1, "u", "first"), (2, "u", LARGE_TEXT), (3, "u", LARGE_TEXT)]
    ).coalesce(1)
    warc.write_archives(pages_df, str(tmp_path), T)
    intact_df = warc.read_archives(spark, str(tmp_path))
    ((start, end),) = rows(intact_df.filter("page_id = 2"), "start", "end")
    (archive,) = tmp_path.glob("*.warc.gz")
    assert gzip.decompress(archive.read_bytes()).count(b"WARC/1.1\r\n") == 3
    data = bytearray(archive.read_bytes())
    data[start + 50] ^= 0xFF
    archive.write_bytes(data)

    entries_df = warc.read_archives(spark, str(tmp_path))
    gaps_df = entries_df.filter("problem IS NOT NULL")
    assert rows(gaps_df, "start", "end", "problem") == [(start, end, "bad_gzip")]
    assert rows(
        warc.resolve_revisits(entries_df), "page_id", "payload", "refers_to"
    ) == [
        (1, b"first", None),
        (3, None, None),
    ]


def test_empty_table_produces_empty_archive(spark, tmp_path):
    output_dir = str(tmp_path / "archives")
    assert warc.write_archives(table(spark, "pages", []), output_dir, T).isEmpty()
    assert warc.resolve_revisits(warc.read_archives(spark, output_dir)).isEmpty()
