"""Tests for streams that read only validated files, using synthetic and deliberately bad data."""

from __future__ import annotations

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    T,
    arrow_table,
    image,
    message,
    reopen_warehouse,
    rows,
    list_parquet_files,
    verdict,
    view,
)
from threatflow import Inputs
from threatflow.plans import intake
from threatflow.queries.common import build_warehouse_with_signals
from threatflow.sources import schemas
from threatflow.sources.inputs import SMS, VERDICTS, VIEWS
from threatflow.sources.landing import LandingTable
from threatflow.sources.tables import AppendOnlyTable, RunNotificationTable
from threatflow.streaming import assets, sms, traffic
from threatflow.streaming.deliveries import watch_deliveries
from threatflow.streaming.feeds import ValidatedFeed
from threatflow.streaming.runtime import start_stream

CORRUPT_BYTES = b"not a table"


def page(domain, count=1):
    record = view(domain, T - MINUTE, html=f"<img src=https://{domain}/i.png>")
    return arrow_table(schemas.VIEWS, [record] * count)


def visits(*records):
    return arrow_table(schemas.VIEWS, records)


def make_verdicts_table(*records):
    return arrow_table(schemas.INPUTS[VERDICTS], records)


def make_phishing_sms_table(sms_id):
    return arrow_table(schemas.SMS, [message(sms_id, "see bad.test", T - 10 * MINUTE)])


class LandingZone:
    """Test helper that writes input files to a landing directory and validates them."""

    def __init__(self, folder, warehouse):
        self.folder, self.warehouse = folder, warehouse
        paths = {table: str(folder / table) for table in (VIEWS, SMS, VERDICTS)}
        self.inputs = Inputs(warehouse.spark, str(folder), paths)

    def put(self, table=VIEWS, **files):
        (self.folder / table).mkdir(exist_ok=True)
        for name, content in files.items():
            if isinstance(content, bytes):
                (self.folder / table / name).write_bytes(content)
            else:
                pq.write_table(content, self.folder / table / name)

    def deliver(self, table=VIEWS, **files):
        self.put(table, **files)
        watch_deliveries(self.inputs, self.warehouse, tables=[table]).awaitTermination()

    def feed(self, table=VIEWS):
        return ValidatedFeed(self.inputs, self.warehouse, table)


@pytest.fixture
def dock(tmp_path, warehouse):
    return LandingZone(tmp_path, warehouse)


def test_invalid_view_files_are_quarantined_until_repaired(dock, dataset, warehouse):
    def run_and_get_queued_domains():
        assets.stream_new_assets(
            dock.feed(), dataset().assets, warehouse
        ).awaitTermination()
        return [
            domain for domain, in rows(warehouse.live_queue.placements.read(), "domain")
        ]

    dock.deliver(
        a=page("a.test"), b=page("b.test").drop_columns("html"), c=CORRUPT_BYTES
    )
    assert run_and_get_queued_domains() == ["a.test"]
    quarantined = rows(warehouse.quarantined_files.read(), "source_file", "outcome")
    outcome_by_file = {Path(file).name: outcome for file, outcome in quarantined}
    assert outcome_by_file == {"b": "missing_column", "c": "unreadable"}
    dock.deliver(a=page("corrected.test"), b=page("b.test"), c=page("c.test"))
    assert run_and_get_queued_domains() == [
        "a.test",
        "b.test",
        "c.test",
        "corrected.test",
    ]


def test_views_are_counted_exactly_once_after_crash_and_redelivery(
    dock, warehouse, monkeypatch
):
    replace_delivery = warehouse.live_counts.replace_delivery

    def write_then_crash(*args):
        replace_delivery(*args)
        raise InterruptedError("crashed after storing")

    dock.deliver(a=page("a.test", 3), b=CORRUPT_BYTES)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(warehouse.live_counts, "replace_delivery", write_then_crash)
        traffic.stream_traffic_anomaly(dock.feed(), warehouse).awaitTermination()
    dock.deliver(a=page("a.test", 3), b=page("b.test", 2))
    traffic.stream_traffic_anomaly(dock.feed(), warehouse).awaitTermination()
    assert rows(warehouse.live_counts.read(), "domain", "views") == [
        ("a.test", 3),
        ("b.test", 2),
    ]


def test_stream_skips_files_corrupted_or_deleted_after_validation(dock, warehouse):
    dock.deliver(a=page("a.test"), b=page("b.test"), c=page("c.test"))
    dock.put(b=CORRUPT_BYTES)
    (dock.folder / VIEWS / "c").unlink()
    seen = []

    def collect_batch(batch_df, _batch_id):
        seen.extend(rows(batch_df, "domain"))

    start_stream(
        "probe", [dock.feed()], collect_batch, warehouse, None
    ).awaitTermination()
    assert seen == [("a.test",)]


def test_watcher_resumes_after_crash_and_feeds_running_stream(
    dock, warehouse, monkeypatch
):
    seen = []

    def crash(_df):
        raise InterruptedError("crashed before logging")

    def collect_batch(batch_df, _batch_id):
        seen.extend(domain for domain, in rows(batch_df, "domain"))

    def wait_for_domains(count):
        deadline = time.monotonic() + 120
        while len(seen) < count and time.monotonic() < deadline:
            time.sleep(0.2)
        return seen

    dock.put(a=page("a.test"), b=CORRUPT_BYTES)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(warehouse.delivered_files, "append", crash)
        dock.deliver()
    watcher = watch_deliveries(dock.inputs, warehouse, SECOND, [VIEWS])
    reader = start_stream("probe", [dock.feed()], collect_batch, warehouse, SECOND)
    try:
        assert wait_for_domains(1) == ["a.test"]
        dock.put(_draft=page("b.test"))
        (dock.folder / VIEWS / "_draft").replace(dock.folder / VIEWS / "b")
        assert wait_for_domains(2) == ["a.test", "b.test"]
    finally:
        watcher.stop()
        reader.stop()


def test_repaired_sms_is_blocked_and_joined_to_subsequent_visit(
    spark, dataset, tmp_path
):
    data = dataset(
        raw_domains_views=[view("bad.test", T - MINUTE)],
        dim_images=[image("https://bad.test/i.png", 0.9, ["bad.test"])],
    )
    warehouse = build_warehouse_with_signals(spark, data.folder, T)
    landing_zone = LandingZone(tmp_path, warehouse)

    def run_and_get_alerts():
        feeds = landing_zone.feed(SMS), landing_zone.feed()
        sms.stream_lure_visits(*feeds, data.suspects, warehouse).awaitTermination()
        return rows(warehouse.lure_visits.read(), "sms_id", "domain")

    landing_zone.deliver(a=page("bad.test"))
    landing_zone.deliver(SMS, m=make_phishing_sms_table(7).drop_columns("raw_text"))
    assert run_and_get_alerts() == []
    landing_zone.deliver(SMS, m=make_phishing_sms_table(7))
    assert run_and_get_alerts() == [(7, "bad.test")]
    sms.stream_sms_blocking(landing_zone.feed(SMS), warehouse).awaitTermination()
    assert rows(warehouse.live_sms.read(), "sms_id", "should_block") == [(7, True)]


def read_bucket_counts(landing_zone):
    traffic.stream_views_5min(
        landing_zone.feed(), landing_zone.warehouse
    ).awaitTermination()
    return rows(
        landing_zone.warehouse.buckets.read(),
        "domain",
        "bucket_ts",
        "views",
        "unique_users",
    )


def test_buckets_add_repaired_rows_and_drop_replaced_rows(dock):
    old_ts = T - 2 * DAY
    late_view = view("a.test", old_ts, 9, ingest_ts=old_ts + 3 * HOUR + SECOND)
    delayed_views = visits(
        view("A.test", old_ts + MINUTE, 1), view("a.test", old_ts, 2), view(None, T, 5)
    )
    dock.deliver(b=delayed_views.drop_columns("user_id"))
    assert read_bucket_counts(dock) == []

    dock.deliver(
        a=visits(
            view("a.test", old_ts, 1),
            late_view,
            view(None, T, None),
            view("a.test", None),
        ),
        c=visits(view("wrong.test", T - 6 * HOUR), view("a.test", old_ts, 3)),
    )
    assert read_bucket_counts(dock) == [
        (None, T, 1, 0),
        ("a.test", old_ts, 2, 2),
        ("wrong.test", T - 6 * HOUR, 1, 1),
    ]
    dock.deliver(b=delayed_views, c=visits(view("right.test", T)))
    corrected = [(None, T, 2, 1), ("a.test", old_ts, 3, 2), ("right.test", T, 1, 1)]
    assert read_bucket_counts(dock) == corrected


def test_recount_reads_only_affected_hours_and_is_idempotent_after_crash(
    dock, monkeypatch
):
    replace_keys = dock.warehouse.buckets.replace_keys
    read = LandingTable.read
    opened_files = set()

    def write_then_crash(*args):
        replace_keys(*args)
        raise InterruptedError("crashed after storing")

    def spy_read(landing, files):
        opened_files.update(Path(file).name for file in files)
        return read(landing, files)

    dock.deliver(
        old=visits(view("a.test", T - DAY)), first=visits(view("a.test", T, 1))
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(dock.warehouse.buckets, "replace_keys", write_then_crash)
        read_bucket_counts(dock)
    assert read_bucket_counts(dock) == [("a.test", T - DAY, 1, 1), ("a.test", T, 1, 1)]

    other_process = LandingZone(dock.folder, reopen_warehouse(dock.warehouse))
    other_process.deliver(second=visits(view("a.test", T, 1), view("a.test", T, 2)))
    monkeypatch.setattr(LandingTable, "read", spy_read)
    assert read_bucket_counts(dock) == [("a.test", T - DAY, 1, 1), ("a.test", T, 3, 2)]
    assert opened_files == {"first", "second"}


def test_verdicts_missing_is_suspicious_do_not_unblock_domains(
    dock, dataset, warehouse, monkeypatch
):
    data = dataset(dim_images=[image(name, None, [f"{name}.test"]) for name in "ab"])

    def run_and_get_suspects():
        assets.stream_domain_signals(
            dock.feed(VERDICTS), data.assets, warehouse
        ).awaitTermination()
        return rows(warehouse.live_domains.read(), "domain", "max_threat")

    def crash(*_args, **_kwargs):
        raise InterruptedError("crashed between two tables")

    first = make_verdicts_table(
        verdict(1, "image", "a", 0.9, T), verdict(2, "image", "b", 0.8, T)
    )
    newer = make_verdicts_table(
        verdict(3, "image", "a", 0.7, T + HOUR), verdict(4, "image", "b", 0.1, T)
    )
    dock.deliver(
        VERDICTS,
        first=first,
        newer=newer.drop_columns("is_suspicious"),
        older=CORRUPT_BYTES,
    )
    assert run_and_get_suspects() == [("a.test", 0.9), ("b.test", 0.8)]

    dock.deliver(VERDICTS, newer=newer)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(warehouse.live_domains, "upsert", crash)
        run_and_get_suspects()
    older = make_verdicts_table(
        verdict(5, "image", "a", 0.1, T - DAY), verdict(0, "image", "b", 0.9, T)
    )
    dock.deliver(VERDICTS, older=older)
    assert run_and_get_suspects() == [("a.test", 0.7)]


def collect_new_domains(landing_zone):
    seen = []

    def collect_batch(batch_df, _batch_id):
        seen.extend(domain for domain, in rows(batch_df, "domain"))

    start_stream(
        "probe", [landing_zone.feed()], collect_batch, landing_zone.warehouse, None
    ).awaitTermination()
    return seen


def test_stream_watches_only_recent_notifications_and_catches_up_on_missed_runs(
    dock, monkeypatch
):
    def write_and_validate(**files):
        dock.put(**files)
        intake.validate_view_files(dock.inputs, dock.warehouse)

    def crash(*_args):
        raise InterruptedError("crashed")

    monkeypatch.setattr(RunNotificationTable, "KEPT_RUNS", 1)
    monkeypatch.setattr(intake, "_RUNS_PER_BLOCK", 1)
    write_and_validate(a=page("a"))
    assert collect_new_domains(dock) == ["a"]
    write_and_validate(b=page("b"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunNotificationTable, "post", crash)
        write_and_validate(c=page("c"))
    write_and_validate()
    assert collect_new_domains(dock) == ["b", "c"]

    write_and_validate(d=page("d"))
    assert len(list_parquet_files(dock.warehouse.recent_checks.location)) == 1
    # An up-to-date stream must not list the whole log or read old log files.
    monkeypatch.setattr(AppendOnlyTable, "discover", crash)
    old_files = list(
        Path(dock.warehouse.delivered_files.location).glob("*/*=[12]/*/*.parquet")
    )
    for file in old_files:
        file.write_bytes(CORRUPT_BYTES)
    assert len(old_files) == 2 and collect_new_domains(dock) == ["d"]


def test_stream_reads_files_validated_by_another_process_and_resumes_after_restart(
    dock, monkeypatch
):
    monkeypatch.setattr(intake, "_RUNS_PER_BLOCK", 1)
    dock.deliver(a=page("a"))
    assert collect_new_domains(dock) == ["a"]
    watcher = LandingZone(dock.folder, reopen_warehouse(dock.warehouse))
    watcher.deliver(b=page("b"))
    assert collect_new_domains(dock) == ["b"]
    watcher.deliver(c=page("c"))
    assert collect_new_domains(
        LandingZone(dock.folder, reopen_warehouse(dock.warehouse))
    ) == ["c"]
