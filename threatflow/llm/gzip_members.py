"""Read a gzip member of any size in bounded memory, up to the first corruption or truncation."""

from __future__ import annotations

import io
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import BinaryIO

MAGIC = b"\x1f\x8b\x08"

# Deflate's maximum compression ratio is about 1000:1, so a chunk decompresses to at most 17 MB.
_CHUNK_BYTES = 16 << 10
# Members whose content exceeds this size are decompressed again on read instead of being buffered.
_MAX_BUFFERED_BYTES = 4 << 20


class GzipMember:
    """The gzip member at offset ``start``, fully validated without reading past ``limit``.

    Attributes:
        problem: The validation error code, or None if the member is valid.
        end: The member's end offset in the file, or ``limit`` if it is invalid.
        size: The number of bytes decompressed before any error.
    """

    def __init__(self, file: BinaryIO, start: int, limit: int) -> None:
        self._file, self._start = file, start
        self._kept: list[bytes] = []
        self.problem: str | None = None
        self.end, self.size = limit, 0
        for chunk in self._inflate():
            self.size += len(chunk)
            self._kept.append(chunk)
            if self.size > _MAX_BUFFERED_BYTES:
                self._kept.clear()

    def content(self) -> BinaryIO:
        """Return the decompressed content as a file-like object.

        For large members, seeking to before the previous seek position restarts decompression.
        """
        if self.size <= _MAX_BUFFERED_BYTES:
            return io.BytesIO(b"".join(self._kept))
        return _ForwardOnlyReader(self._inflate)

    def _inflate(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(wbits=31)
        position = self._start
        while not decompressor.eof:
            self._file.seek(position)
            if not (chunk := self._file.read(min(_CHUNK_BYTES, self.end - position))):
                self.problem = "truncated"
                return
            position, snapshot = position + len(chunk), decompressor.copy()
            try:
                yield decompressor.decompress(chunk)
            except zlib.error:
                self.problem = "bad_gzip"
                # A failed call returns no output, so replay the chunk byte by byte to recover the
                # data before the corruption.
                with suppress(zlib.error):
                    yield from (snapshot.decompress(bytes([byte])) for byte in chunk)
                return
        self.end = position - len(decompressor.unused_data)


class _ForwardOnlyReader(io.BufferedIOBase):
    """A file-like reader over byte chunks that buffers only from the last seek position onward."""

    def __init__(self, open_chunks: Callable[[], Iterator[bytes]]) -> None:
        self._open_chunks = open_chunks
        self._chunks = open_chunks()
        self._held = bytearray()
        self._first = self._offset = 0

    def seek(self, position: int) -> int:
        if position < self._first:
            self._chunks, self._held, self._first = self._open_chunks(), bytearray(), 0
        while self._hold(1) and self._first + len(self._held) < position:
            self._first += len(self._held)
            self._held.clear()
        del self._held[: position - self._first]
        self._first, self._offset = position, 0
        return position

    def tell(self) -> int:
        return self._first + self._offset

    def read(self, size: int) -> bytes:
        self._hold(self._offset + size)
        data = bytes(self._held[self._offset : self._offset + size])
        self._offset += len(data)
        return data

    def readline(self, limit: int) -> bytes:
        search_start = self._offset
        search_end = self._offset + limit
        while search_start < search_end and self._hold(search_start + 1):
            if (newline_pos := self._held.find(b"\n", search_start, search_end)) >= 0:
                return self.read(newline_pos + 1 - self._offset)
            search_start = len(self._held)
        return self.read(limit)

    def _hold(self, size: int) -> bool:
        """Fill the buffer to at least ``size`` bytes, returning False if the input ends first."""
        while (
            len(self._held) < size and (chunk := next(self._chunks, None)) is not None
        ):
            self._held += chunk
        return len(self._held) >= size
