"""Tests for downloading asset content. Hosts and responses are mocked, so no socket is opened."""

from __future__ import annotations

import io
import socket
import threading
from types import SimpleNamespace

import pytest

from tests.support import DAY, HOUR, T, fetch, image, rows, script, sha256_hex, view
from threatflow.operators import content
from threatflow.plans.content import run_content_fetch, run_swap_reassessment
from threatflow.queries.assets import fetch_asset_content
from threatflow.queries.common import PAYLOAD_SCORER
from threatflow.sources import web

LARGE_BODY = b"x" * (20 << 20)
PUBLIC_ADDRESS = "1.2.3.4"


def make_http_response(status, body=b"", **headers):
    lines = [
        f"HTTP/1.1 {status} X",
        *(f"{name}: {value}" for name, value in headers.items()),
    ]
    return "\r\n".join([*lines, "", ""]).encode() + body


HTTP_RESPONSES = {
    "ok.made-up": make_http_response(200, b"payload"),
    "missing.made-up": make_http_response(404, b"no"),
    "large.made-up": make_http_response(200, LARGE_BODY),
    "hop0.made-up": make_http_response(200, b"far"),
    **{
        f"hop{n + 1}.made-up": make_http_response(301, Location=f"//hop{n}.made-up")
        for n in range(10)
    },
    "cut.made-up": make_http_response(200, b"half", **{"Content-Length": 8}),
    "garbled.made-up": b"\x00\x01",
    "moved.made-up": make_http_response(302, Location="//ok.made-up/a b"),
    "circle.made-up": make_http_response(302, Location="/"),
    "trap.made-up": make_http_response(302, Location="http://169.254.169.254/"),
    "disk.made-up": make_http_response(302, Location="file:///etc/hostname"),
    "inside.made-up": make_http_response(200, b"secret"),
}


@pytest.fixture
def canned_web(monkeypatch):
    def fake_getaddrinfo(host, port, **_):
        return [
            (
                0,
                0,
                0,
                "",
                ("10.0.0.1" if host == "inside.made-up" else PUBLIC_ADDRESS, port),
            )
        ]

    def fake_create_connection(address, _timeout):
        assert address == (PUBLIC_ADDRESS, 80)
        sent = []
        return SimpleNamespace(
            sendall=sent.append,
            makefile=lambda _: io.BytesIO(
                HTTP_RESPONSES[sent[0].decode().split("Host:")[1].split()[0]]
            ),
            close=lambda: None,
        )

    monkeypatch.setattr(socket, "getaddrinfo", fake_getaddrinfo)
    monkeypatch.setattr(socket, "create_connection", fake_create_connection)


@pytest.mark.parametrize(
    ("host", "expected"),
    [
        ("ok.made-up", ("answered", 200, b"payload", sha256_hex("payload"))),
        ("missing.made-up", ("answered", 404, b"no", sha256_hex("no"))),
        ("moved.made-up", ("answered", 200, b"payload", sha256_hex("payload"))),
        ("hop10.made-up", ("answered", 200, b"far", sha256_hex("far"))),
        ("circle.made-up", ("redirect_loop",)),
        *((host, ("failed",)) for host in ("cut.made-up", "garbled.made-up", "[")),
        *(
            (host, ("not_public",))
            for host in (
                "trap.made-up",
                "disk.made-up",
                "inside.made-up",
                "a.test",
                "intranet",
            )
        ),
    ],
)
def test_download_returns_expected_outcome(canned_web, host, expected):
    parts = web.download(f"http://{host}/gr\xf6\xdfe.png?v=1", timeout_seconds=60)
    assert list(parts) == [web.DownloadPart(*expected)]


def test_download_chunks_large_payload_and_enforces_timeout(canned_web):
    parts = list(web.download("http://large.made-up", timeout_seconds=60))
    assert [part.outcome for part in parts] == ["partial"] * 4 + ["answered"]
    assert (
        parts[-1].content_id
        == sha256_hex(b"".join(part.payload for part in parts))
        == sha256_hex(LARGE_BODY)
    )
    assert list(web.download("http://ok.made-up", timeout_seconds=0)) == [
        web.DownloadPart("timeout")
    ]


def test_requests_to_different_hosts_run_concurrently():
    barrier = threading.Barrier(3, timeout=30)

    def fetch_from_host(host):
        barrier.wait()
        yield from (f"{host}1", f"{host}2")

    results = web.iterate_concurrently(map(fetch_from_host, "abcdef"), at_once=3)
    assert sorted(results) == [f"{host}{part}" for host in "abcdef" for part in (1, 2)]


def test_queued_and_stale_urls_are_fetched_once_and_identified_by_content_hash(
    dataset, warehouse
):
    html = """<img src=/new><script src=/new></script>
        <img src=data:,x><script>https://a.test/inline</script>"""
    data = dataset(
        raw_domains_views=[view("a.test", T, html=html)] * 2,
        dim_images=[image("https://a.test/fresh", 0.1, [])],
        dim_scripts=[script("https://a.test/old", 0.1, [], assessed_ts=T - 31 * DAY)],
    )

    def fake_download(url, _timeout):
        yield web.DownloadPart("answered", 200, url[-3:].encode())

    for _ in range(2):
        run_content_fetch(
            data.tallies(), data.assets(), warehouse, T, download=fake_download
        )
    downloads_df = warehouse.downloads.read()
    assert rows(downloads_df, "reason", "payload") == [
        ("queued", b"new"),
        ("stale", b"old"),
    ]
    assert rows(content.current_content(downloads_df), "url", "content_id") == [
        ("https://a.test/new", sha256_hex("new")),
        ("https://a.test/old", sha256_hex("old")),
    ]


def test_retries_only_timeouts_and_detects_content_swap_in_chunked_payload(
    dataset, warehouse
):
    urls = ["https://a.test/quick", "https://a.test/slow"]
    data = dataset(
        dim_scripts=[script(url, 0.1, [], assessed_ts=T - 31 * DAY) for url in urls],
        asset_fetches=[fetch(i, url, b"same") for i, url in enumerate(urls)],
    )

    def download_first_attempt(url, _timeout):
        yield (
            web.DownloadPart("timeout")
            if "slow" in url
            else web.DownloadPart("answered", 200, b"same")
        )

    def download_second_attempt(_url, _timeout):
        yield web.DownloadPart("partial", payload=b"grab")
        yield web.DownloadPart("answered", 200, b"Fields", "id of the whole")

    for run_ts, download in (
        (T, download_first_attempt),
        (T + HOUR, download_second_attempt),
    ):
        run_content_fetch(
            data.tallies(), data.assets(), warehouse, run_ts, download=download
        )
    assert rows(warehouse.downloads.read(T + HOUR), "url", "part") == [
        (urls[1], 0),
        (urls[1], 1),
    ]
    for expected_queue in ([(urls[1], "id of the whole")], []):
        run_swap_reassessment(data, warehouse, T + HOUR, PAYLOAD_SCORER)
        assert (
            rows(warehouse.swap_queue.read(), "asset_ref", "content_id")
            == expected_queue
        )
        assert rows(warehouse.dim_scripts.read(), "threat_score") == [(0.1,), (0.9375,)]


def test_reserved_and_malformed_hosts_are_logged_without_a_request(spark, awkward):
    outcomes = rows(
        fetch_asset_content(spark, awkward), "outcome", "http_status", "payload"
    )
    assert set(outcomes) == {("not_public", None, None)}
