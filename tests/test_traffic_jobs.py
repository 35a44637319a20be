"""Tests for how the traffic jobs handle reruns, late data, outages and invalid input."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    T,
    arrow_table,
    assert_tables_equal,
    at,
    rows,
    list_parquet_files,
    view,
)
from threatflow import InputError, Inputs, Settings, Warehouse
from threatflow.operators import traffic
from threatflow.plans import traffic as jobs
from threatflow.sources import schemas
from threatflow.sources.inputs import VIEWS

MIDNIGHT = at("2024-01-30")
SLOT = 5 * MINUTE


@pytest.fixture
def steady(dataset):
    """Two days of steady traffic on one domain, and a burst on another just before midnight."""
    views = [
        view("steady", MIDNIGHT + 6 * HOUR - step * 4 * MINUTE) for step in range(800)
    ]
    views += [view("burst", MIDNIGHT - 2 * DAY + step * SLOT) for step in range(12)]
    views += [view("burst", MIDNIGHT - 7 * MINUTE, user_id) for user_id in range(150)]
    runs = [
        {"run_id": 1, "slot_ts": MIDNIGHT, "attempt": 1, "status": "success"},
        {"run_id": 2, "slot_ts": MIDNIGHT + SLOT, "attempt": 1, "status": "failed"},
    ]
    return dataset(raw_domains_views=views, cycle_runs=runs)


def test_late_views_are_counted_within_allowed_lateness(dataset, warehouse):
    bucket_ts = T - 3 * HOUR
    ingest_times = (bucket_ts, T, T + SECOND)
    inputs = dataset(
        raw_domains_views=[view("a", bucket_ts, ingest_ts=ts) for ts in ingest_times]
    )
    for run_ts, expected in ((T - SLOT, 1), (T, 2), (T, 2), (T + SLOT, 2)):
        jobs.run_views_5min(inputs, warehouse, run_ts)
        assert rows(warehouse.buckets.read(), "bucket_ts", "views") == [
            (bucket_ts, expected)
        ]


@pytest.mark.parametrize("job", [jobs.run_views_5min, jobs.run_traffic_anomaly])
def test_jobs_fail_before_writing_on_invalid_input(spark, dataset, warehouse, job):
    with pytest.raises(InputError, match="no rows"):
        job(dataset(), warehouse, T)
    inputs = dataset(raw_domains_views=[view("a", T)])
    with pytest.raises(ValueError, match="grid"):
        job(inputs, warehouse, T + MINUTE)
    pq.write_table(
        pq.read_table(inputs.path(VIEWS)).drop_columns("user_id"), inputs.path(VIEWS)
    )
    with pytest.raises(InputError, match="user_id"):
        job(inputs, warehouse, T)
    assert (
        spark.sql(f"SHOW TABLES IN {warehouse.database}")
        .filter("NOT isTemporary")
        .isEmpty()
    )


def test_incremental_runs_match_backfill_across_midnight_and_outage(
    spark, steady, warehouse
):
    slots = [MIDNIGHT - SLOT, MIDNIGHT, MIDNIGHT, MIDNIGHT + 5 * HOUR]
    for slot in slots:
        jobs.run_traffic_anomaly(steady, warehouse, slot)
    backfill_warehouse = Warehouse.scratch(spark)
    jobs.backfill_traffic(steady, backfill_warehouse, MIDNIGHT, slots[-1])
    jobs.backfill_traffic(steady, backfill_warehouse, slots[0], MIDNIGHT + HOUR)

    backfilled_df = backfill_warehouse.anomalies.read()
    assert_tables_equal(backfilled_df, steady.anomalies(slots[0], slots[-1]))
    assert_tables_equal(
        warehouse.anomalies.read(),
        backfilled_df.filter(backfilled_df.run_ts.isin(slots)),
    )
    assert_tables_equal(warehouse.buckets.read(), backfill_warehouse.buckets.read())
    assert_tables_equal(warehouse.profile.read(), backfill_warehouse.profile.read())
    during_outage_df = jobs.read_latest_traffic_run(warehouse, MIDNIGHT + HOUR)
    assert rows(during_outage_df, "domain", "is_anomaly") == [
        ("burst", True),
        ("steady", False),
    ]


@pytest.mark.parametrize(
    ("prunes", "expected"), [(False, (120, True)), (True, (60, False))]
)
def test_run_result_is_independent_of_previous_run(spark, dataset, prunes, expected):
    mispartitioned_view = view("a", T - HOUR, view_date=(T - DAY).date())
    inputs = dataset(
        raw_domains_views=[
            view("a", T - DAY),
            *[view("a", T - HOUR), mispartitioned_view] * 60,
        ]
    )
    for slots in ([T], [T - SLOT, T]):
        warehouse = Warehouse.scratch(spark)
        for slot in slots:
            jobs.run_traffic_anomaly(
                inputs, warehouse, slot, Settings(prune_by_view_date=prunes)
            )
        assert rows(warehouse.anomalies.read(T), "last_hour_views", "is_anomaly") == [
            expected
        ]


def test_single_slot_catch_up_reuses_profile_and_finalized_buckets(steady, warehouse):
    missed_slot = MIDNIGHT + 5 * HOUR
    jobs.run_traffic_anomaly(steady, warehouse, missed_slot - SLOT)
    profile_files = list_parquet_files(warehouse.profile.location)
    finalized_files = set(
        warehouse.buckets.read(None, missed_slot - 3 * HOUR).inputFiles()
    )
    jobs.catch_up_traffic(steady, warehouse, missed_slot, missed_slot)
    assert list_parquet_files(warehouse.profile.location) == profile_files
    assert finalized_files < set(warehouse.buckets.read().inputFiles())
    assert_tables_equal(
        warehouse.anomalies.read(missed_slot), steady.anomalies(missed_slot)
    )


def test_rerun_after_bucket_expiry_preserves_profile(steady, warehouse):
    jobs.backfill_traffic(steady, warehouse, MIDNIGHT, MIDNIGHT + SLOT)
    profile_before = warehouse.profile.read().toArrow()
    warehouse.buckets.expire(MIDNIGHT + DAY)
    jobs.run_traffic_anomaly(steady, warehouse, MIDNIGHT + SLOT)
    assert_tables_equal(warehouse.profile.read(), profile_before)


def test_catch_up_skips_successful_runs_and_is_idempotent(steady, warehouse):
    completed_run_df = steady.anomalies(MIDNIGHT).replace("steady", "as it was stored")
    warehouse.anomalies.replace_window(completed_run_df)
    first, last = MIDNIGHT - SLOT, MIDNIGHT + 8 * HOUR
    missed_slots = dict(rows(jobs.catch_up_traffic(steady, warehouse, first, last)))
    assert MIDNIGHT not in missed_slots and (
        missed_slots[first],
        missed_slots[MIDNIGHT + SLOT],
        missed_slots[last],
    ) == (0, 1, 0)
    all_runs_df = steady.anomalies(first, last)
    expected_df = all_runs_df.filter(all_runs_df.run_ts != MIDNIGHT).union(
        completed_run_df
    )
    assert_tables_equal(warehouse.anomalies.read(), expected_df)
    assert jobs.catch_up_traffic(steady, warehouse, first, last).isEmpty()
    assert jobs.read_latest_traffic_run(warehouse, last).isEmpty()


def test_repair_profile_rewrites_only_changed_dates(dataset, warehouse):
    late_view = view(None, MIDNIGHT - MINUTE, ingest_ts=MIDNIGHT + SECOND)
    inputs = dataset(raw_domains_views=[late_view, view("a", MIDNIGHT - 3 * DAY)])
    warehouse.profile.replace_window(traffic.profile_at_midnight(inputs.views()))
    files_before = set(warehouse.profile.read().inputFiles())
    assert rows(jobs.repair_profile(inputs, warehouse)) == [
        (late_view["view_date"], None, 55, 0, 0, 1, 1)
    ]
    assert files_before < set(warehouse.profile.read().inputFiles())
    assert_tables_equal(
        warehouse.profile.read(), traffic.hourly_offset_profile(inputs.buckets())
    )
    assert jobs.repair_profile(inputs, warehouse).isEmpty()


def test_reload_overwrites_date_in_clean_and_quarantine_tables(dataset, warehouse):
    initial_views = [
        view("HTTP://kept as sent", T - DAY),
        view("https://A.test/", T - DAY),
        view(None, T),
    ]
    jobs.load_clean_views(dataset(raw_domains_views=initial_views), warehouse)
    reload_inputs = dataset(
        raw_domains_views=[view("b.test", T), view("ignored.test", T - DAY)]
    )
    jobs.load_clean_views(reload_inputs, warehouse, MIDNIGHT, MIDNIGHT + DAY)
    assert rows(warehouse.clean_views.read(), "domain") == [("a.test",), ("b.test",)]
    quarantined = rows(warehouse.quarantine.read(), "domain", "outcome")
    assert quarantined == [("HTTP://kept as sent", "bad_domain")]


def test_long_allowed_lateness_recomputes_from_first_changed_date(
    spark, tmp_path, warehouse
):
    landing_dir = tmp_path / f"{VIEWS}.parquet"
    settings = Settings(lateness=32 * DAY)
    inputs = Inputs(spark, str(tmp_path))
    tables = (warehouse.buckets, warehouse.profile)
    landing_dir.mkdir()

    def write_views_file(filename, *days_ago):
        timestamps = [
            MIDNIGHT - days * DAY + offset * SLOT
            for days in days_ago
            for offset in (-1, 1)
        ]
        pq.write_table(
            arrow_table(schemas.VIEWS, [view("a", ts) for ts in timestamps]),
            landing_dir / filename,
        )

    def run_and_list_old_partition_files(day):
        jobs.run_traffic_anomaly(inputs, warehouse, MIDNIGHT + day * DAY, settings)
        buckets_df = traffic.views_5min(inputs.read(VIEWS))
        assert_tables_equal(warehouse.buckets.read(), buckets_df)
        assert_tables_equal(
            warehouse.profile.read(), traffic.hourly_offset_profile(buckets_df)
        )
        return [
            list_parquet_files(f"{table.location}/view_date=2024-01-10")
            for table in tables
        ]

    write_views_file("first.parquet", 20, 12, 1)
    initial_files = run_and_list_old_partition_files(0)
    assert all(initial_files)
    write_views_file("late.parquet", 12)
    assert run_and_list_old_partition_files(1) == initial_files
    write_views_file("late.parquet", 9, 8)
    assert run_and_list_old_partition_files(2) == initial_files
    (landing_dir / "late.parquet").unlink()
    assert run_and_list_old_partition_files(3) == initial_files
