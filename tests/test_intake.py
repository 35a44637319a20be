"""Tests for per-file validation of deliveries, using synthetic pages and deliberately corrupted files."""

from __future__ import annotations

import logging
from datetime import date
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    T,
    arrow_table,
    make_df,
    message,
    reopen_warehouse,
    rows,
    list_parquet_files,
    view,
)
from threatflow import InputError, Inputs, Warehouse
from threatflow.plans import assets, cycle, maintenance, traffic
from threatflow.plans.intake import (
    validate_view_files,
    build_delivery_log,
    get_repair_start,
)
from threatflow.queries.common import KEYWORD_SCORER
from threatflow.session import run_concurrently
from threatflow.sources import landing, schemas
from threatflow.sources.inputs import SMS, VIEWS
from threatflow.sources.landing import LandingTable

SLOT = 5 * MINUTE
SKIMMER_HTML = "<script>grabFields()</script>"


def make_views_table(domain, ts=T - MINUTE, count=1):
    return arrow_table(schemas.VIEWS, [view(domain, ts, html=SKIMMER_HTML)] * count)


class DeliveryWriter:
    """Writes files to delivery-date partitions. The views root has characters that need escaping."""

    def __init__(self, spark, base_dir, other_inputs_dir):
        self.root = base_dir / "in [a] {b} 100% é"
        self.roots = {VIEWS: self.root, SMS: base_dir / "messages"}
        self.inputs = Inputs(
            spark,
            other_inputs_dir,
            {name: str(root) for name, root in self.roots.items()},
        )
        self.put(0, "sms", arrow_table(schemas.SMS, [message(1, "see b.test")]), SMS)

    def put(self, days_ago, name, content, table=VIEWS, column="delivery_date"):
        path = self.roots[table] / f"{column}={(T - days_ago * DAY).date()}" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, bytes):
            path.write_bytes(content)
        else:
            pq.write_table(content, path, row_group_size=50)
        return path


@pytest.fixture
def new_feed(spark, dataset, tmp_path_factory):
    return lambda: DeliveryWriter(
        spark, tmp_path_factory.mktemp("feed"), dataset().folder
    )


def quarantined(warehouse):
    records = rows(
        warehouse.quarantined_files.read(), "source_file", "outcome", "cause"
    )
    return {Path(file).name: details for file, *details in records}


def read_sightings(warehouse):
    records = rows(warehouse.extracted_assets.read(), "domain", "source_file")
    return [(domain, Path(file).name) for domain, file in records]


def test_invalid_files_are_quarantined_with_cause_and_loaded_after_repair(
    new_feed, warehouse, caplog
):
    feed = new_feed()
    valid_table = make_views_table("a.test")
    invalid_files = {
        "no-html": valid_table.drop_columns(["html", "user_id"]),
        "no-times": valid_table.drop_columns(["view_ts", "view_date"]),
        "bare": valid_table.drop_columns("html").slice(0, 0),
        "mistyped": valid_table.set_column(2, "user_id", pa.array(["one"])),
        "garbage": b"PAR1 not Parquet PAR1",
        "large-garbage": bytes(2 << 20),
        "blank": b"",
        "rowless": valid_table.slice(0, 0),
        "torn": make_views_table("a.test", count=150),
    }
    paths = {
        name: feed.put(9, name, content) for name, content in invalid_files.items()
    }
    column_chunk = pq.read_metadata(paths["torn"]).row_group(2).column(4)
    with paths["torn"].open("r+b") as file:
        file.seek(column_chunk.dictionary_page_offset)
        file.write(b"\xff" * column_chunk.total_compressed_size)
    feed.put(0, "fine", valid_table)
    feed.put(0, "nulls", arrow_table(schemas.VIEWS, [view(None, None, None)]))

    with caplog.at_level(logging.WARNING):
        assets.load_deliveries(feed.inputs, warehouse, T)
    quarantined_files = quarantined(warehouse)
    assert (
        len(caplog.records) == len(invalid_files)
        and quarantined_files.pop("garbage")[0] == "unreadable"
    )
    assert quarantined_files == {
        "no-html": ["missing_column", "lacks the columns user_id, html"],
        "no-times": ["missing_column", "lacks the columns view_ts, view_date"],
        "bare": ["missing_column", "lacks the columns html"],
        "mistyped": ["unreadable", "only 0 of 1 rows can be decoded"],
        "large-garbage": ["unreadable", "has no footer"],
        "blank": ["unreadable", "has no footer"],
        "rowless": ["empty", "has no rows"],
        "torn": ["unreadable", "only 100 of 150 rows can be decoded"],
    }
    assert read_sightings(warehouse) == [("a.test", "fine")]

    files_before = list_parquet_files(warehouse.location)
    assets.load_deliveries(feed.inputs, reopen_warehouse(warehouse), T + SLOT)
    assert list_parquet_files(warehouse.location) == files_before

    paths.pop("blank").unlink()
    for name in paths:
        feed.put(9, name, make_views_table("repaired.test"))
    reopened = reopen_warehouse(warehouse)
    assets.load_deliveries(feed.inputs, reopened, T + 2 * SLOT)
    assert not quarantined(reopened)
    assert read_sightings(reopened) == [
        ("a.test", "fine"),
        *(("repaired.test", n) for n in sorted(paths)),
    ]
    delivery_date = date(2024, 1, 21)
    assert rows(build_delivery_log(reopened)) == [
        *(
            (1, delivery_date, outcome, 0, 0)
            for outcome in ("empty", "missing_column", "unreadable")
        ),
        (1, T.date(), "loaded", 2, 1),
        (2, delivery_date, "loaded", 8, 8),
    ]


def test_cycle_skips_invalid_files_and_backfills_after_repair(new_feed, warehouse):
    feed = new_feed()
    delayed_views = make_views_table("b.test", T - 9 * HOUR, count=3)
    feed.put(0, "1", make_views_table("a.test"))
    feed.put(0, "2", delayed_views.drop_columns("html"))
    delayed_sms = arrow_table(schemas.SMS, [message(2, "see a.test")])
    feed.put(0, "retry", delayed_sms.drop_columns("raw_text"), SMS)
    report = rows(maintenance.check_input_files(feed.inputs), "table_name", "outcome")
    assert report == list(product((VIEWS, SMS), ("loaded", "missing_column")))

    def run_and_collect(run_ts):
        cycle.run_cycle(feed.inputs, warehouse, run_ts, KEYWORD_SCORER)
        blocked_domains = rows(warehouse.script_blocks.snapshot(run_ts), "domain")
        return blocked_domains, rows(warehouse.buckets.read(), "domain", "views")

    assert run_and_collect(T) == ([("a.test",)], [("a.test", 1)])
    feed.put(0, "2", delayed_views)
    feed.put(0, "retry", delayed_sms, SMS)
    assert run_and_collect(T + SLOT) == (
        [("a.test",), ("b.test",)],
        [("a.test", 1), ("b.test", 3)],
    )
    assert get_repair_start(warehouse) is None
    decisions = rows(
        warehouse.sms_blocks.read(), "snapshot_ts", "sms_id", "should_block"
    )
    assert decisions == [(T, 1, False), (T + SLOT, 1, True), (T + SLOT, 2, True)]


def test_sightings_are_written_once_regardless_of_job_order(spark, new_feed):
    feed = new_feed()
    feed.put(
        0,
        "1",
        pa.concat_tables(
            [make_views_table("a.test"), make_views_table("b.test", T - HOUR)]
        ),
    )
    feed.put(1, "2", make_views_table("c.test", T - DAY))
    jobs = {
        "all": lambda target: assets.run_extraction(feed.inputs, target),
        "part": lambda target: assets.run_extraction(feed.inputs, target, T - SLOT, T),
        "load": lambda target: assets.load_deliveries(feed.inputs, target, T),
        "cycle": lambda target: assets.run_assessment(
            feed.inputs, target, T, KEYWORD_SCORER
        ),
    }

    def check_job_order(order):
        target = Warehouse.scratch(spark)
        for name in order.split():
            jobs[name](target)
        assert read_sightings(target) == [
            ("a.test", "1"),
            ("b.test", "1"),
            ("c.test", "2"),
        ]
        assert rows(target.dim_scripts.read(), "domains") == [
            (["a.test", "b.test", "c.test"],)
        ]

    job_orders = ("all cycle", "part cycle all", "cycle part", "part load cycle")
    run_concurrently(
        spark, *(lambda order=order: check_job_order(order) for order in job_orders)
    )


def test_loaded_pages_are_reprocessed_only_if_sightings_may_have_expired(
    new_feed, warehouse
):
    feed = new_feed()
    table = warehouse.extracted_assets
    for days_ago, domain in ((99, "old.test"), (0, "new.test")):
        feed.put(days_ago, "1", make_views_table(domain, T - days_ago * DAY))
        assets.load_deliveries(feed.inputs, warehouse, T)
    table.expire(maintenance.get_retention_cutoffs(warehouse, T)[table])
    retained_files = list_parquet_files(table.location)
    assets.run_assessment(feed.inputs, warehouse, T, KEYWORD_SCORER)
    assert rows(warehouse.dim_scripts.read(), "domains") == [
        (["new.test", "old.test"],)
    ]
    assert list_parquet_files(table.location) == retained_files


def test_replacing_a_loaded_file_removes_its_old_sightings_and_views(
    new_feed, warehouse
):
    feed = new_feed()
    feed.put(0, "kept", make_views_table("kept.test"))
    for step, domain in enumerate(("old.test", "newer.test")):
        feed.put(0, "replaced", make_views_table(domain, T - (9 - step) * HOUR))
        traffic.run_traffic_anomaly(feed.inputs, warehouse, T + step * SLOT)
        assets.load_deliveries(feed.inputs, warehouse, T + step * SLOT)
    assert read_sightings(warehouse) == [
        ("kept.test", "kept"),
        ("newer.test", "replaced"),
    ]
    assert rows(warehouse.buckets.read(), "domain") == [("kept.test",), ("newer.test",)]


def test_cycle_file_accesses_do_not_grow_with_history(spark, new_feed, monkeypatch):
    file_accesses = []
    original_scan = LandingTable._scan
    original_listing = LandingTable.listing

    def spy_scan(landing_table, files, *args, **kwargs):
        file_accesses.extend(("opened", Path(file).name) for file in files)
        return original_scan(landing_table, files, *args, **kwargs)

    def spy_listing(landing_table, days):
        listing_df = original_listing(landing_table, days)
        file_accesses.extend(
            ("listed", Path(file).name) for (file,) in rows(listing_df, "source_file")
        )
        return listing_df

    def record_file_accesses(history_days):
        feed = new_feed()
        warehouse = Warehouse.scratch(spark)
        feed.put(0, "recent", make_views_table("a.test", T - HOUR))
        for days_ago in range(1, history_days):
            feed.put(days_ago, "old", make_views_table("a.test", T - days_ago * DAY))
            feed.put(
                days_ago,
                "old",
                arrow_table(schemas.SMS, [message(2, "hi", T - days_ago * DAY)]),
                SMS,
            )
        cycle.run_cycle(feed.inputs, warehouse, T, KEYWORD_SCORER)
        late_views = [view("late.test", T - 200 * DAY, html=SKIMMER_HTML, ingest_ts=T)]
        feed.put(0, "late", arrow_table(schemas.VIEWS, late_views))
        file_accesses.clear()
        with monkeypatch.context() as patch:
            patch.setattr(LandingTable, "_scan", spy_scan)
            patch.setattr(LandingTable, "listing", spy_listing)
            cycle.run_cycle(feed.inputs, warehouse, T + SLOT, KEYWORD_SCORER)
        assert ("late.test",) in rows(
            warehouse.script_blocks.snapshot(T + SLOT), "domain"
        )
        return sorted(file_accesses)

    expected = [("listed", name) for name in ("late", "recent", "sms")]
    expected += [("opened", name) for name in ("late", "late", "recent", "sms")]
    assert record_file_accesses(1) == record_file_accesses(365) == expected


@pytest.mark.parametrize(
    ("column", "subfolder", "has_true_folders", "runs"),
    [
        ("view_date", "", True, 1),
        ("delivery_date", "9/", True, 5),
        ("delivery_date", "", False, 5),
    ],
)
def test_late_files_are_discovered_immediately_or_on_partition_rescan(
    new_feed, warehouse, monkeypatch, column, subfolder, has_true_folders, runs
):
    if not has_true_folders:
        monkeypatch.setattr(landing, "_TRUE_FOLDERS", ())
    feed = new_feed()
    for days_ago in (0, 2, 3, 4, -900):
        feed.put(
            days_ago, f"{subfolder}first", make_views_table("first"), column=column
        )
    validate_view_files(feed.inputs, warehouse, T)
    for days_ago, name in (
        (0, "current"),
        (3, "old"),
        (50, "unknown"),
        (-900, "future"),
    ):
        feed.put(days_ago, subfolder + name, make_views_table(name), column=column)
    pq.write_table(make_views_table("stray"), feed.root / "stray")

    def discover_domains(run_ts):
        views_df = validate_view_files(feed.inputs, warehouse, run_ts).covering(
            T - HOUR, T
        )
        return {domain for (domain,) in rows(views_df, "domain")}

    domains_per_run = [discover_domains(T + step * SLOT) for step in range(1, runs + 1)]
    assert (
        domains_per_run[0] >= {"first", "current", "unknown", "future", "stray"}
        and "old" in domains_per_run[-1]
    )


def test_empty_feed_raises_and_preserves_stored_views(dataset, warehouse):
    traffic.run_views_5min(
        dataset(raw_domains_views=[view("a", T - HOUR)]), warehouse, T
    )
    with pytest.raises(InputError, match="no rows"):
        traffic.run_views_5min(dataset(), warehouse, T)
    assert warehouse.buckets.read().count() == 1


@pytest.mark.parametrize(
    ("table", "write"),
    [
        ("quarantined_files", "replace"),
        ("delivered_files", "append"),
        ("marks", "set"),
        ("extracted_assets", "replace_deliveries"),
    ],
)
def test_crash_after_any_write_causes_no_data_loss_or_duplicates(
    new_feed, warehouse, monkeypatch, table, write
):
    feed = new_feed()
    original_write = getattr(getattr(warehouse, table), write)

    def write_then_crash(*args):
        original_write(*args)
        raise InterruptedError

    feed.put(0, "1", make_views_table("a.test"))
    for second_file in (b"not Parquet", make_views_table("b.test")):
        feed.put(5, "2", second_file)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(getattr(warehouse, table), write, write_then_crash)
            assets.load_deliveries(feed.inputs, warehouse, T)
        assets.load_deliveries(feed.inputs, warehouse, T)
    assert read_sightings(warehouse) == [
        ("a.test", "1"),
        ("b.test", "2"),
    ] and not quarantined(warehouse)
    log_entries = rows(build_delivery_log(warehouse), "outcome", "views", "sightings")
    assert log_entries == [("loaded", 1, 1), ("loaded", 1, 1), ("unreadable", 0, 0)]


def test_feed_without_valid_files_fails_cycle_but_is_logged_by_load(
    new_feed, warehouse
):
    feed = new_feed()
    feed.put(0, "1", make_views_table("a.test").drop_columns("html"))
    for recheck in (False, True):
        with pytest.raises(InputError, match="html"):
            cycle.run_cycle(feed.inputs, warehouse, T, KEYWORD_SCORER)
        assets.load_deliveries(feed.inputs, warehouse, recheck=recheck)
    assert rows(build_delivery_log(warehouse), "run_no", "views") == [(1, 0), (2, 0)]


def test_catalog_table_is_validated_per_file(spark, warehouse):
    table_name = f"{warehouse.database}.{VIEWS}"
    views_df = make_df(spark, schemas.VIEWS, [view("a.test", T, html=SKIMMER_HTML)])
    views_df.write.partitionBy("view_date").saveAsTable(table_name, format="orc")
    inputs = Inputs(spark, f"catalog:{warehouse.database}")
    views_df.drop("html").write.orc(inputs.storage(VIEWS)[0], "append", "view_date")
    assets.load_deliveries(inputs, warehouse)
    log_entries = rows(build_delivery_log(warehouse), "outcome", "sightings")
    assert log_entries == [("loaded", 1), ("missing_column", 0)]
