"""Download a single URL. URLs come from malicious pages and are treated as untrusted input.

This module depends only on the standard library, so it can be shipped to executors with its tasks.
"""

from __future__ import annotations

import hashlib
import http.client
import ipaddress
import re
import socket
import ssl
import time
from collections.abc import Generator, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import closing
from itertools import islice
from typing import Any, NamedTuple
from urllib.parse import quote, urljoin, urlsplit

PART_BYTES = 4 << 20
# Reserved domain names that never host a public site (RFC 2606, RFC 6762).
RESERVED_NAMES = (
    "example",
    "example.com",
    "example.net",
    "example.org",
    "invalid",
    "local",
    "localhost",
    "test",
)
_PORTS = {"http": 80, "https": 443}


class DownloadPart(NamedTuple):
    """One part of a download.

    Attributes:
        outcome: ``partial`` if more parts follow. The last part has ``answered``, ``not_public``,
            ``redirect_loop``, ``timeout`` or ``failed``.
        content_id: SHA-256 of the full response body, set on the last part of a complete response.
    """

    outcome: str
    http_status: int | None = None
    payload: bytes | None = None
    content_id: str | None = None


def download(url: str, timeout_seconds: float) -> Iterator[DownloadPart]:
    """Stream a URL's payload from public addresses only, with no size or redirect limit."""
    deadline = time.monotonic() + timeout_seconds
    visited = set()
    try:
        while url not in visited:
            visited.add(url)
            location = yield from _stream_response(url, deadline)
            if location is None:
                return
            url = urljoin(url, location)
        yield DownloadPart("redirect_loop")
    except TimeoutError:
        yield DownloadPart("timeout")
    except (OSError, ValueError, http.client.HTTPException):
        yield DownloadPart("failed")


def iterate_concurrently(
    sources: Iterable[Iterator[Any]], at_once: int
) -> Iterator[Any]:
    """Yield items as they become ready, advancing up to ``at_once`` iterators concurrently."""
    pending = iter(sources)
    with ThreadPoolExecutor(at_once) as pool:
        running = {
            pool.submit(next, source, None): source
            for source in islice(pending, at_once)
        }
        while running:
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                source = running.pop(future)
                if (item := future.result()) is not None:
                    yield item
                elif (source := next(pending, None)) is None:
                    continue
                running[pool.submit(next, source, None)] = source


def may_be_public(host: str) -> bool:
    """Return whether the host is a global IP address or a non-reserved, fully qualified name."""
    try:
        return ipaddress.ip_address(host).is_global
    except ValueError:
        name = host.lower().removesuffix(".")
    is_reserved = any(
        f".{name}".endswith(f".{reserved}") for reserved in RESERVED_NAMES
    )
    return (
        not is_reserved and re.fullmatch(r"([\w-]+\.)+[^\W\d][\w-]+", name) is not None
    )


def _resolve_public_address(host: str, port: int) -> str | None:
    if not may_be_public(host):
        return None
    addresses = (
        entry[4][0] for entry in socket.getaddrinfo(host, port, type=socket.SOCK_STREAM)
    )
    return next(
        (address for address in addresses if ipaddress.ip_address(address).is_global),
        None,
    )


def _seconds_until(deadline: float) -> float:
    if (remaining := deadline - time.monotonic()) <= 0:
        raise TimeoutError
    return remaining


def _stream_response(
    url: str, deadline: float
) -> Generator[DownloadPart, None, str | None]:
    """Send one request and yield its response in parts, or return the redirect location."""
    parsed = urlsplit(url)
    host = parsed.hostname or ""
    port = parsed.port or _PORTS.get(parsed.scheme)
    if parsed.scheme not in _PORTS or not (
        address := _resolve_public_address(host, port)
    ):
        yield DownloadPart("not_public")
        return None
    with closing(http.client.HTTPConnection(host, port)) as connection:
        # Connect to the validated address, as a second lookup could differ (DNS rebinding).
        connection.sock = socket.create_connection(
            (address, port), _seconds_until(deadline)
        )
        connection.default_port = _PORTS[parsed.scheme]
        if parsed.scheme == "https":
            context = ssl.create_default_context()
            connection.sock = context.wrap_socket(connection.sock, server_hostname=host)
        target = (parsed.path or "/") + (f"?{parsed.query}" if parsed.query else "")
        connection.request("GET", quote(target, safe="%/?=&:@!$'()*+,;"))
        response = connection.getresponse()
        if 300 <= response.status < 400 and (
            location := response.getheader("Location")
        ):
            return location
        yield from _parts(response, deadline)
        return None


def _parts(
    response: http.client.HTTPResponse, deadline: float
) -> Iterator[DownloadPart]:
    digest, buffer = hashlib.sha256(), bytearray()
    while chunk := response.read1(65536):
        _seconds_until(deadline)
        if len(buffer) >= PART_BYTES:
            yield DownloadPart("partial", payload=bytes(buffer))
            buffer.clear()
        digest.update(chunk)
        buffer += chunk
    if response.length:
        raise http.client.IncompleteRead(bytes(buffer), response.length)
    yield DownloadPart("answered", response.status, bytes(buffer), digest.hexdigest())
