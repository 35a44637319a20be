"""Serialize and parse WARC records (ISO 28500), with recovery from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

from threatflow.llm.gzip_members import MAGIC, GzipMember

# Larger payloads do not fit in a Spark row. Their records are still validated, sized and listed.
MAX_PAYLOAD_BYTES = (1 << 31) - (1 << 20)

_END = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_ANY_START = re.compile(re.escape(MAGIC) + b"|" + _VERSION_LINE.pattern)
_START_BYTES = 10
_FIELD = re.compile(r"([!-9;-~]+):[ \t]*(.*)")
_LENGTH = re.compile("[0-9]{1,18}")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_CONTROL_BYTE = re.compile(rb"[\x00-\x08]")
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_CHUNK_BYTES = 16 << 10
_BLOCK_PIECE_BYTES = 1 << 20


class Record(NamedTuple):
    """A valid record, with the byte range of the record itself or its enclosing gzip member or gap.

    Attributes:
        fields: the WARC header fields, keyed by lowercase name.
        payload: the content block, without headers if it is an HTTP message; None if not retained.
        salvaged: whether the record is in or after a corrupt region. If so, it may be a copy of a
            record that was embedded in the corrupt record's payload.
    """

    start: int
    end: int
    fields: dict[str, str]
    http_headers: bytes
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    salvaged: bool = False


class Gap(NamedTuple):
    """A quarantined byte range and the validation check that failed at its start."""

    start: int
    end: int
    problem: str


class _CorruptRecordError(Exception):
    """Raised when no valid record starts at an offset. The message names the failed check."""


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record with its length and block digest, as one gzip member if ``compress``."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    record = b"".join(["\r\n".join(["WARC/1.1", *lines]).encode(), _END, block, _END])
    return zlib.compress(record, level=4, wbits=31) if compress else record


def scan_records(file: BinaryIO, payloads: bool = True) -> Iterator[Record | Gap]:
    """Yield the valid records of a seekable file and the gaps between them, in order.

    After a failed check, the scan resynchronizes at the next gzip header or version line. It
    searches from the next byte because a corrupt record's length cannot be trusted, and false
    matches only extend the gap. Records and gaps together cover every byte, and at most one payload
    is in memory at a time.
    """
    seen_gap = False
    for entry in _scan(file, file.seek(0, io.SEEK_END), payloads, allow_gzip=True):
        seen_gap |= isinstance(entry, Gap)
        yield (
            entry._replace(salvaged=True)
            if seen_gap and isinstance(entry, Record)
            else entry
        )


def _scan(
    file: BinaryIO, size: int, payloads: bool, allow_gzip: bool = False
) -> Iterator[Record | Gap]:
    position = 0
    gap = None
    corrupt_member_offsets = []
    while position < size:
        file.seek(position)
        is_member = allow_gzip and file.read(len(MAGIC)) == MAGIC
        try:
            if is_member:
                entries, end = _read_member(file, position, size, payloads)
            else:
                record = _read_record(file, position, size, payloads)
                entries, end = [record], record.end
        except _CorruptRecordError as error:
            gap = gap or Gap(position, size, str(error))
            if is_member:
                corrupt_member_offsets.append(position)
            position = _find_next_start(file, position + 1, size)
            continue
        if gap:
            yield from _recover_from_gap(
                file, gap._replace(end=position), corrupt_member_offsets, payloads
            )
        yield from entries
        position = end
        gap = None
        corrupt_member_offsets = []
    if gap:
        yield from _recover_from_gap(file, gap, corrupt_member_offsets, payloads)


def _recover_from_gap(
    file: BinaryIO, gap: Gap, corrupt_member_offsets: list[int], payloads: bool
) -> Iterator[Record | Gap]:
    """Yield the records recoverable from a gap's corrupt gzip members, followed by the gap.

    Without a valid member checksum, a record must have a block digest. A record that ends its member
    is never trusted: it is usually the only one, so the corruption may well be in its header.
    """
    for start in corrupt_member_offsets:
        member = GzipMember(file, start, gap.end)
        for entry in _scan(member.content(), member.size, payloads):
            if isinstance(entry, Record) and entry.end < member.size:
                if (
                    entry.fields.get("warc-block-digest", "").lower().partition(":")[0]
                    in _DIGESTS
                ):
                    yield entry._replace(start=gap.start, end=gap.end, salvaged=True)
    yield gap


def _find_next_start(file: BinaryIO, position: int, size: int) -> int:
    while position < size:
        file.seek(position)
        if match := _ANY_START.search(file.read(_CHUNK_BYTES + _START_BYTES)):
            return position + match.start()
        position += _CHUNK_BYTES
    return size


def _read_member(
    file: BinaryIO, start: int, size: int, payloads: bool
) -> tuple[Iterable[Record | Gap], int]:
    """Validate a gzip member's checksum and length, then return its entries and end offset."""
    member = GzipMember(file, start, size)
    if member.problem:
        raise _CorruptRecordError(member.problem)
    if not member.size:
        return [Gap(start, member.end, "empty_member")], member.end
    entries = _scan(member.content(), member.size, payloads)
    return (
        entry._replace(start=start, end=member.end) for entry in entries
    ), member.end


def _read_record(file: BinaryIO, start: int, size: int, keep_payload: bool) -> Record:
    file.seek(start)
    if not _VERSION_LINE.fullmatch(file.read(_START_BYTES)):
        raise _CorruptRecordError("no_version_line")
    fields = _read_fields(file)
    length = int(fields["content-length"])
    end = file.tell() + length + len(_END)
    if end > size:
        raise _CorruptRecordError("truncated")
    block_digest = _StreamingDigest(fields.get("warc-block-digest", ""))
    payload_digest = _StreamingDigest(fields.get("warc-payload-digest", ""), "sha256")
    headers = bytearray()
    payload_chunks = [] if keep_payload and length <= MAX_PAYLOAD_BYTES else None
    in_headers = fields.get("content-type", "").startswith("application/http")
    for chunk in _read_chunks(file, length):
        block_digest.update(chunk)
        if in_headers:
            header_tail, blank_line, chunk = (bytes(headers[-3:]) + chunk).partition(
                _END
            )
            headers[-3:], in_headers = header_tail, not blank_line
        payload_digest.update(chunk)
        if payload_chunks is not None:
            payload_chunks.append(chunk)
    if file.read(len(_END)) != _END:
        raise _CorruptRecordError("bad_length")
    if not block_digest.is_as_stated():
        raise _CorruptRecordError("bad_block_digest")
    # The payload digest covers the full decoded body, which only a complete, non-chunked response
    # is guaranteed to contain.
    is_partial = fields.keys() & {"warc-truncated", "warc-segment-number"}
    if (
        fields["warc-type"] == "response"
        and not is_partial
        and b"chunked" not in headers.lower()
    ):
        if not payload_digest.is_as_stated():
            raise _CorruptRecordError("bad_payload_digest")
    payload = None if payload_chunks is None else b"".join(payload_chunks)
    return Record(
        start,
        end,
        fields,
        bytes(headers),
        payload,
        payload_digest.size,
        payload_digest.sha256(),
    )


def _read_chunks(file: BinaryIO, length: int) -> Iterator[bytes]:
    for remaining in range(length, 0, -_BLOCK_PIECE_BYTES):
        if remaining < length:
            # Seeking lets a gzip member discard buffered data before this offset.
            file.seek(file.tell())
        yield file.read(min(remaining, _BLOCK_PIECE_BYTES))


def _read_fields(file: BinaryIO) -> dict[str, str]:
    lines: dict[str, list[str]] = {}
    name = None
    while (raw := _read_line(file)) != b"\r\n":
        line = raw.decode(errors="replace")
        if not raw.endswith(b"\r\n"):
            raise _CorruptRecordError(
                "bad_header" if raw.endswith(b"\n") else "truncated"
            )
        if name and line[0] in " \t":
            lines[name].append(line.strip())
        elif match := _FIELD.match(line):
            lines[name := match[1].lower()] = [match[2].strip(" \t\r")]
        else:
            raise _CorruptRecordError("bad_header")
    fields = {name: " ".join(folded_lines) for name, folded_lines in lines.items()}
    if _REQUIRED_FIELDS - fields.keys() or not _LENGTH.fullmatch(
        fields["content-length"]
    ):
        raise _CorruptRecordError("bad_header")
    return fields


def _read_line(file: BinaryIO) -> bytes:
    """Read a header line of any length, failing fast on a long run of binary data."""
    chunks = [file.readline(_CHUNK_BYTES)]
    while len(chunks[-1]) == _CHUNK_BYTES and not chunks[-1].endswith(b"\n"):
        if _CONTROL_BYTE.search(chunks[-1]):
            raise _CorruptRecordError("bad_header")
        chunks.append(file.readline(_CHUNK_BYTES))
    return b"".join(chunks)


class _StreamingDigest:
    """Incrementally compute a byte stream's size and hashes to verify an expected digest."""

    def __init__(self, expected_digest: str, *algorithms: str) -> None:
        self._algorithm, _, self._stated = expected_digest.lower().partition(":")
        enabled_algorithms = {self._algorithm, *algorithms}.intersection(_DIGESTS)
        self._hashes = {
            algorithm: hashlib.new(algorithm) for algorithm in enabled_algorithms
        }
        self.size = 0

    def update(self, chunk: bytes) -> None:
        self.size += len(chunk)
        for hasher in self._hashes.values():
            hasher.update(chunk)

    def sha256(self) -> str:
        return self._hashes["sha256"].hexdigest()

    def is_as_stated(self) -> bool:
        """Check the expected digest, in hex or base32. Unknown algorithms pass unverified."""
        if self._algorithm not in _DIGESTS:
            return True
        digest = self._hashes[self._algorithm].digest()
        return self._stated == digest.hex() or (
            self._stated.rstrip("=")
            == base64.b32encode(digest).decode().lower().rstrip("=")
        )
