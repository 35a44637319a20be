"""Tests for overwriting, upserting and expiring rows in warehouse tables."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    T,
    make_df,
    reopen_warehouse,
    rows,
    count_parquet_rows,
    list_parquet_files,
)
from threatflow.plans.maintenance import apply_retention
from threatflow.sources import schemas
from threatflow.sources.daily import BatchTable


def buckets(spark, views_by_ts, domain="a"):
    records = (
        {"domain": domain, "bucket_ts": ts, "views": views}
        for ts, views in views_by_ts.items()
    )
    return make_df(spark, schemas.BUCKETS, records)


def make_state_snapshots_df(spark, snapshot_ts, *domains):
    records = ({"snapshot_ts": snapshot_ts, "domain": domain} for domain in domains)
    return make_df(spark, schemas.STATE_SNAPSHOTS, records)


def inject_write_failure(df):
    """Add a filter that makes a task fail after the write has started."""
    return df.repartition(2).filter("assert_true(rand() < 0, 'lost task') IS NULL")


def files(table):
    return list_parquet_files(table.location)


def counts(table):
    return dict(rows(table.read(), "bucket_ts", "views"))


def test_replace_window_overwrites_only_rows_in_range(spark, warehouse):
    table = warehouse.buckets
    start = T - 2 * DAY
    outside_window = {T - 3 * DAY: 1, start - 5 * MINUTE: 2, T: 3}
    table.replace_window(
        buckets(spark, outside_window | {start: 4, T - DAY: 5, T - 5 * MINUTE: 6})
    )
    other_date_files = {file for file in files(table) if "2024-01-27" in str(file)}

    for _ in range(2):
        table.replace_window(buckets(spark, {start: 40, T: 99}), start, T)
        assert rows(table.read(), "bucket_ts", "views") == sorted(
            (outside_window | {start: 40}).items()
        )
    table.replace_window(buckets(spark, {}), start, T)
    assert counts(table) == outside_window
    assert other_date_files and other_date_files <= files(table)


def test_new_window_does_not_rewrite_existing_files(spark, warehouse):
    table = warehouse.buckets
    table.replace_window(buckets(spark, {T - HOUR: 1}), T - HOUR, T)
    files_before = files(table)
    table.replace_window(buckets(spark, {T: 2}), T, T + HOUR)
    assert files_before < files(table)
    assert table.latest_before(T) == T - HOUR and table.latest_before(T - HOUR) is None


def test_unaffected_files_of_same_date_are_not_rewritten(spark, warehouse):
    table = warehouse.buckets
    slots = [T - step * 5 * MINUTE for step in range(6, 0, -1)]
    table.replace_window(buckets(spark, dict.fromkeys([T - 9 * DAY, *slots], 1)), end=T)
    updates_df = buckets(spark, {slots[3]: 3})
    for operation, expected_unchanged in (
        (lambda: table.replace_window(buckets(spark, {slots[4]: 2}), slots[4], T), 5),
        (
            lambda: table.replace_keys(
                updates_df, updates_df.select("domain", "bucket_ts")
            ),
            5,
        ),
        (lambda: table.expire(slots[2]), 3),
    ):
        files_before = files(table)
        operation()
        assert len(files_before & files(table)) == expected_unchanged
    assert counts(table) == {slots[2]: 1, slots[3]: 3, slots[4]: 2}
    assert len(table.read(slots[3] + MINUTE, slots[4]).inputFiles()) == 1


def make_visits_df(spark, batch_id, *timestamps):
    return make_df(
        spark,
        schemas.VISITS,
        ({"user_id": batch_id, "view_ts": ts} for ts in timestamps),
    )


def folders(table):
    return {file.parent for file in files(table)}


def test_micro_batch_partitions_are_compacted_per_hour(spark, warehouse, monkeypatch):
    monkeypatch.setattr(BatchTable, "QUIET_BATCHES", 2)
    monkeypatch.setattr(BatchTable, "MAX_PARTITIONS_PER_HOUR", 4)
    table, expected = warehouse.live_visits, []
    for batch_id in range(36):
        timestamps = [T + batch_id // 12 * HOUR, *[T] * (batch_id == 25)]
        table = reopen_warehouse(warehouse).live_visits if batch_id == 30 else table
        table.replace_delivery(make_visits_df(spark, batch_id, *timestamps), batch_id)
        expected += [(batch_id, ts) for ts in timestamps]
        assert len(folders(table)) <= 2 * 4 + 1
    partitions_per_hour = Counter(folder.parent.name for folder in folders(table))
    assert (
        partitions_per_hour["from_minute=720"],
        partitions_per_hour["from_minute=780"],
    ) == (1, 1)

    for batch_id, ts in ((35, T + 2 * HOUR), (3, T)):
        table.replace_delivery(make_visits_df(spark, batch_id, ts), batch_id)
        assert rows(table.read(), "user_id", "view_ts") == sorted(expected)
    assert table.read_around(make_visits_df(spark, 0, T)).count() == 13
    table.drop_before(T + 2 * HOUR)
    assert (
        count_parquet_rows(files(table))
        == reopen_warehouse(warehouse).live_visits.read().count()
        == 12
    )


def test_interrupted_compaction_does_not_duplicate_rows(spark, warehouse, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(BatchTable, "MAX_PARTITIONS_PER_HOUR", 2)
    table = warehouse.live_visits
    for batch_id in (0, 1):
        table.replace_delivery(make_visits_df(spark, batch_id, T), batch_id)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "_drop", raise_interrupted)
        table.replace_delivery(make_visits_df(spark, 2, T), 2)
    table = reopen_warehouse(warehouse).live_visits
    assert count_parquet_rows(files(table)) == 4 and rows(table.read(), "user_id") == [
        (0,),
        (1,),
    ]
    for batch_id in (2, 2, 3):
        table.replace_delivery(make_visits_df(spark, batch_id, T), batch_id)
    assert count_parquet_rows(files(table)) == 4 and rows(table.read(), "user_id") == [
        *zip(range(4))
    ]


def test_replace_delivery_overwrites_only_rows_of_same_batch(spark, warehouse):
    def make_batch_df(*timestamps):
        return make_df(spark, schemas.VISITS, ({"view_ts": ts} for ts in timestamps))

    table = warehouse.live_visits
    history = [T - days * DAY for days in range(9)]
    table.replace_delivery(make_batch_df(*history), 0)
    files_before = files(table)
    table.replace_delivery(make_batch_df(T, T - 3 * HOUR), 1)
    table.replace_delivery(make_batch_df(T - DAY + HOUR), 1)
    assert files_before < files(table)
    assert rows(table.read(), "view_ts") == [
        (ts,) for ts in sorted([*history, T - DAY + HOUR])
    ]
    nearby_df = table.read_around(make_batch_df(T - DAY + HOUR))
    assert rows(nearby_df, "view_ts") == [(T - DAY,), (T - DAY + HOUR,)]


def test_replace_keys_is_null_safe(spark, warehouse):
    table = warehouse.buckets
    table.replace_window(
        buckets(spark, {T: 1}).union(buckets(spark, {T: 2, T - DAY: 3}, None))
    )
    updates_df = buckets(spark, {T: 20}, None)
    table.replace_keys(updates_df, updates_df.select("domain", "bucket_ts"))
    assert rows(table.read(), "domain", "views") == [(None, 3), (None, 20), ("a", 1)]


def test_expire_keeps_row_at_cutoff_and_frees_storage(spark, warehouse):
    table = warehouse.buckets
    table.replace_window(
        buckets(spark, {T - DAY: 1, T - 5 * MINUTE: 2, T: 3, T + DAY: 4})
    )
    table.expire(T)
    assert counts(table) == {T: 3, T + DAY: 4}
    assert spark.read.parquet(table.location).count() == 2
    retained_files = files(table)
    table.expire(T)
    assert files(table) == retained_files


def test_snapshot_as_of_falls_back_for_missing_but_not_empty_snapshots(
    spark, warehouse
):
    table = warehouse.state_snapshots
    assert table.latest() is None and rows(table.snapshot_as_of(T)) == []
    table.replace_snapshot(make_state_snapshots_df(spark, T - HOUR, "old"), T - HOUR)
    table.replace_snapshot(make_state_snapshots_df(spark, T + HOUR, "future"), T + HOUR)
    assert rows(table.snapshot_as_of(T), "domain") == [("old",)]
    table.replace_snapshot(make_state_snapshots_df(spark, T), T)
    assert table.latest(T) == T and rows(table.snapshot_as_of(T)) == []
    table.expire(T + HOUR)
    assert rows(spark.read.parquet(table.location), "domain") == [("future",)]


def test_failed_writes_leave_tables_unchanged(spark, warehouse):
    snapshots = warehouse.state_snapshots
    live_domains = warehouse.live_domains
    blocklist = warehouse.blocklist
    blocklist_df = make_df(spark, schemas.BLOCKLIST, [{"domain": "good"}])
    snapshots.replace_snapshot(make_state_snapshots_df(spark, T, "good"), T)
    live_domains.upsert(make_state_snapshots_df(spark, T, "good"))
    blocklist.replace(blocklist_df)
    warehouse.buckets.replace_window(buckets(spark, {T: 1}, "good"))
    failing_writes = [
        lambda: snapshots.replace_snapshot(
            inject_write_failure(make_state_snapshots_df(spark, T, "bad")), T
        ),
        lambda: snapshots.replace_snapshot(
            inject_write_failure(make_state_snapshots_df(spark, T + HOUR, "bad")),
            T + HOUR,
        ),
        lambda: live_domains.upsert(
            inject_write_failure(make_state_snapshots_df(spark, T, "bad")),
            deleted=blocklist_df,
        ),
        lambda: blocklist.replace(inject_write_failure(blocklist_df)),
        lambda: warehouse.buckets.replace_window(
            inject_write_failure(buckets(spark, {T: 2})), T, T + HOUR
        ),
    ]
    for write in failing_writes:
        with pytest.raises(PySparkException, match="lost task"):
            write()
    assert snapshots.latest() == T
    for table in (snapshots, live_domains, blocklist, warehouse.buckets):
        assert rows(table.read(), "domain") == [("good",)]


@pytest.mark.parametrize("bystanders", [0, 100])
def test_upserts_and_deletes_match_dict_semantics(spark, warehouse, bystanders):
    table = warehouse.live_domains
    rng = random.Random(3)
    table.FOLD_EVERY = 3
    expected = dict.fromkeys(["a", *map(str, range(bystanders))])
    table.upsert(make_state_snapshots_df(spark, T, *expected))
    base_files = files(table)
    for step in range(8):
        *upserted_keys, deleted_key = rng.sample("abcde", 3)
        expected = expected | dict.fromkeys(upserted_keys, step)
        expected.pop(deleted_key, None)
        records = (
            {"domain": domain, "suspicious_image_count": step}
            for domain in upserted_keys
        )
        table.upsert(
            make_df(spark, schemas.LIVE_DOMAINS, records),
            make_state_snapshots_df(spark, T, deleted_key),
        )
        assert rows(table.read(), "domain", "suspicious_image_count") == sorted(
            expected.items()
        )
    assert rows(spark.table(f"{warehouse.database}.live_suspect_domains")) == rows(
        table.read()
    )
    assert len(table.partitions()) <= 7
    # Base files are rewritten only when the changes are large relative to the table.
    assert (base_files <= files(table)) == bool(bystanders)
    assert count_parquet_rows(files(table) - base_files) < 30


def test_tables_missing_from_catalog_are_recovered_from_files(spark, warehouse):
    warehouse.state_snapshots.replace_snapshot(
        make_state_snapshots_df(spark, T - HOUR, "a"), T - HOUR
    )
    warehouse.state_snapshots.replace_snapshot(make_state_snapshots_df(spark, T), T)
    warehouse.buckets.replace_window(buckets(spark, {T - DAY: 1, T: 2}))
    reopened = reopen_warehouse(warehouse)
    assert reopened.state_snapshots.latest() == T
    reopened.buckets.replace_window(buckets(spark, {T + HOUR: 3}), T, T + DAY)
    assert counts(reopened.buckets) == {T - DAY: 1, T + HOUR: 3}
    reopened.state_snapshots.replace_snapshot(
        make_state_snapshots_df(spark, T), T - HOUR
    )
    empty_snapshots = reopen_warehouse(warehouse).state_snapshots
    assert (
        empty_snapshots.latest(T - HOUR) == T - HOUR
        and empty_snapshots.read().isEmpty()
    )


def test_retention_after_restart_permanently_deletes_expired_data(spark, warehouse):
    timestamps = (T - DAY, T - 5 * MINUTE, T)
    for ts in timestamps:
        warehouse.state_snapshots.replace_snapshot(
            make_state_snapshots_df(spark, ts, "a"), ts
        )
        decision = {"sms_id": ts.day + ts.minute * 99, "signals_ts": ts}
        warehouse.live_sms.upsert(
            make_df(spark, schemas.LIVE_SMS_DECISIONS, [decision])
        )
    warehouse.buckets.replace_window(buckets(spark, dict.fromkeys(timestamps, 1)))
    for expected_removed in (2, 0):
        reopened = reopen_warehouse(warehouse)
        cutoffs = dict.fromkeys(
            [reopened.buckets, reopened.state_snapshots, reopened.live_sms], T
        )
        assert len(reopened.state_snapshots.partitions()) == 1 + expected_removed
        assert (
            rows(apply_retention(cutoffs), "rows_removed", "rows_kept")
            == [(expected_removed, 1)] * 3
        )
        assert count_parquet_rows(list_parquet_files(warehouse.location)) == 3
