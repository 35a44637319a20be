"""Tests for streaming jobs against reference SQL, across micro-batches and crash recovery."""

from __future__ import annotations

from itertools import pairwise

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    STATE_STORE_PROVIDER_KEY,
    FileFeed,
    T,
    arrow_table,
    assert_tables_equal,
    configured,
    image,
    message,
    reopen_warehouse,
    rows,
    count_parquet_rows,
    run_sql,
    list_parquet_files,
    verdict,
    view,
)
from threatflow import Inputs
from threatflow.operators.traffic import build_profile_for_runs
from threatflow.plans.blocking import run_domain_signals
from threatflow.plans.maintenance import get_retention_cutoffs
from threatflow.queries import streams_sql
from threatflow.queries.common import Dataset, build_warehouse_with_signals, week_start
from threatflow.session import SESSION_DEFAULTS
from threatflow.sources import schemas
from threatflow.sources.daily import BatchTable
from threatflow.sources.inputs import SMS, VERDICTS, VIEWS
from threatflow.streaming import assets, sms, traffic


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(autouse=True)
def early_merges(monkeypatch):
    monkeypatch.setattr(BatchTable, "MAX_PARTITIONS_PER_HOUR", 2)


@pytest.fixture
def feed(spark, tmp_path):
    return lambda table: FileFeed(spark, tmp_path, table)


@pytest.fixture
def run_with_crash(awkward, monkeypatch):
    """Stream the edge-case tables in three batches, crashing between the first write and its commit."""

    def run(start_query, feeds, sink, write_method):
        pending = {}
        for source in feeds:
            data = pq.read_table(f"{awkward}/{source.table}.parquet")
            data = data.sort_by("ingest_ts") if source.table == VIEWS else data
            batch_size = data.num_rows // 3 + 1
            first, *pending[source] = (
                data.slice(i * batch_size, batch_size) for i in range(3)
            )
            source.deliver(first)
        original_write = getattr(sink, write_method)

        def write_and_crash(*args, **kwargs):
            original_write(*args, **kwargs)
            raise InterruptedError("crashed after storing")

        expect_crash = pytest.raises(
            StreamingQueryException, match="crashed after storing"
        )
        with monkeypatch.context() as patch, expect_crash:
            patch.setattr(sink, write_method, write_and_crash)
            start_query().awaitTermination()
        for source, batches in pending.items():
            source.deliver(*batches)
        start_query().awaitTermination()

    return run


def test_buckets(spark, feed, run_with_crash, awkward, warehouse):
    views = feed(VIEWS)

    def start_query():
        return traffic.stream_views_5min(views.stream(), warehouse)

    with configured(
        spark, {STATE_STORE_PROVIDER_KEY: SESSION_DEFAULTS[STATE_STORE_PROVIDER_KEY]}
    ):
        run_with_crash(start_query, [views], warehouse.buckets, "replace_keys")
    assert_tables_equal(
        warehouse.buckets.read(), run_sql(awkward, streams_sql.STREAM_VIEWS_5MIN)
    )


def test_bucket_state_is_evicted_by_ingest_time_not_client_time(feed, warehouse):
    views = feed(VIEWS)
    views.deliver(
        [
            view("old", T - DAY),
            view("a", T),
            view("fast clock", T + 99 * DAY, ingest_ts=T),
        ],
        [view("a", T, ingest_ts=T + 3 * HOUR)],
        [
            view("a", T, user_id=2, ingest_ts=T + 3 * HOUR + delay * SECOND)
            for delay in (0, 1)
        ],
    )
    query = traffic.stream_views_5min(views.stream(), warehouse)
    query.awaitTermination()
    stored = rows(warehouse.buckets.read(), "domain", "views", "unique_users")
    assert stored == [("a", 3, 2), ("fast clock", 1, 1), ("old", 1, 1)]
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1, 1]


def test_anomalies(spark, feed, run_with_crash, awkward, warehouse):
    views = feed(VIEWS)
    profile = build_profile_for_runs(Dataset(spark, awkward).views(), week_start(T), T)
    warehouse.profile.replace_window(profile)

    def start_query():
        return traffic.stream_traffic_anomaly(
            views.stream(), warehouse, week_start(T), T
        )

    run_with_crash(start_query, [views], warehouse.anomalies, "replace_window")
    assert_tables_equal(
        warehouse.anomalies.read(), run_sql(awkward, streams_sql.STREAM_TRAFFIC_ANOMALY)
    )


def test_close_slots_finalizes_last_slots_when_feed_is_split_mid_hour(
    spark, feed, awkward, warehouse
):
    views = feed(VIEWS)
    all_views = pq.read_table(f"{awkward}/{VIEWS}.parquet")
    ingest_ts = pc.field("ingest_ts")
    bounds = pairwise([T - 999 * DAY, T - 50 * MINUTE, T - 40 * MINUTE, T])
    views.deliver(
        *(
            all_views.filter((ingest_ts > start) & (ingest_ts <= end))
            for start, end in bounds
        )
    )
    profile = build_profile_for_runs(Dataset(spark, awkward).views(), week_start(T), T)
    warehouse.profile.replace_window(profile)
    traffic.stream_traffic_anomaly(
        views.stream(), warehouse, week_start(T), T
    ).awaitTermination()
    assert warehouse.anomalies.read(T).isEmpty()
    traffic.close_slots(warehouse, week_start(T), T)
    assert_tables_equal(
        warehouse.anomalies.read(), run_sql(awkward, streams_sql.STREAM_TRAFFIC_ANOMALY)
    )
    retained_hours = {
        file.parts[-3] for file in list_parquet_files(warehouse.live_counts.location)
    }
    assert retained_hours == {"from_minute=660", "from_minute=720"}


def test_new_assets(spark, feed, run_with_crash, awkward, warehouse):
    views = feed(VIEWS)

    def start_query():
        return assets.stream_new_assets(
            views.stream(), Dataset(spark, awkward).assets, warehouse
        )

    run_with_crash(start_query, [views], warehouse.live_queue.rows, "upsert")
    assert_tables_equal(
        warehouse.live_queue.read(), run_sql(awkward, streams_sql.STREAM_NEW_ASSETS)
    )


def test_domain_signals(spark, feed, run_with_crash, awkward, warehouse):
    verdicts = feed(VERDICTS)

    def start_query():
        return assets.stream_domain_signals(
            verdicts.stream(), Dataset(spark, awkward).assets, warehouse
        )

    run_with_crash(start_query, [verdicts], warehouse.live_listings, "upsert")
    assert_tables_equal(
        warehouse.live_domains.read(),
        run_sql(awkward, streams_sql.STREAM_DOMAIN_SIGNALS),
    )

    benign_update = {"is_suspicious": False, "assessed_ts": T + DAY}
    previous_verdicts = pq.read_table(f"{awkward}/{VERDICTS}.parquet").to_pylist()
    verdicts.deliver([row | benign_update for row in previous_verdicts])
    start_query().awaitTermination()
    assert warehouse.live_domains.read().isEmpty()


def test_sms_decisions(spark, feed, run_with_crash, awkward):
    messages = feed(SMS)
    warehouse = build_warehouse_with_signals(spark, awkward, T)

    def start_query():
        return sms.stream_sms_blocking(messages.stream(), warehouse)

    run_with_crash(start_query, [messages], warehouse.live_sms, "upsert")
    decisions = warehouse.live_sms.read().select(*schemas.SMS_DECISIONS)
    assert_tables_equal(decisions, run_sql(awkward, streams_sql.STREAM_SMS_BLOCKING))


def test_single_row_batch_writes_only_changed_rows(feed, dataset, warehouse):
    sites = [f"d{i}.test" for i in range(500)]
    data = dataset(
        dim_images=[image("common", 0.1, sites), image("rare", 0.1, sites[:1])]
    )
    views, verdicts = feed(VIEWS), feed(VERDICTS)
    file_sets = []
    for i, (url, hosts) in enumerate((("common", sites), ("rare", ["new.test"]))):
        views.deliver([view(host, T, html="<img src=//cdn.test/a>") for host in hosts])
        verdicts.deliver([verdict(i, "image", url, 0.9, T)])
        assets.stream_new_assets(
            views.stream(), data.assets, warehouse
        ).awaitTermination()
        assets.stream_domain_signals(
            verdicts.stream(), data.assets, warehouse
        ).awaitTermination()
        file_sets.append(list_parquet_files(warehouse.location))
    assert file_sets[0] < file_sets[1]
    assert count_parquet_rows(file_sets[1] - file_sets[0]) == len(
        ["placement", "listing", "domain"]
    )


def test_new_signals_reprocess_last_hour_without_new_messages(feed, dataset, warehouse):
    def flag_domain(domain, snapshot_ts):
        flagged = dataset(dim_images=[image("u", 0.9, [domain])]).assets()
        run_domain_signals(flagged, reopen_warehouse(warehouse), snapshot_ts)

    def get_blocked_ids():
        return rows(warehouse.live_sms.read().filter("should_block"), "sms_id")

    # The messages are synthetic.
    messages = feed(SMS)
    flag_domain("a.test", T)
    messages.deliver(
        [message(1, "a.test"), message(2, "b.test"), message(3, "b.test", T - HOUR)]
    )
    query = sms.stream_sms_blocking(messages.stream(), warehouse, every=SECOND)
    try:
        query.processAllAvailable()
        assert get_blocked_ids() == [(1,)]
        flag_domain("b.test", T + 5 * MINUTE)
        query.processAllAvailable()
        assert get_blocked_ids() == [(2,)]
    finally:
        query.stop()
    flag_domain("a.test", T + 5 * MINUTE)
    sms.stream_sms_blocking(messages.stream(), warehouse).awaitTermination()
    assert get_blocked_ids() == [(1,)]


def test_only_retention_job_expires_decisions(dataset, warehouse):
    for snapshot_ts, sms_ids in ((T, [1, 2]), (T + 8 * DAY, [2, 3])):
        data = dataset(
            raw_sms=[message(sms_id, "a.test", received_ts=None) for sms_id in sms_ids]
        )
        run_domain_signals(data.assets(), warehouse, snapshot_ts)
        sms.upsert_sms_decisions(data.read(SMS), warehouse)
    assert warehouse.live_sms.read().count() == 3
    warehouse.live_sms.expire(
        get_retention_cutoffs(warehouse, T + 8 * DAY)[warehouse.live_sms]
    )
    assert rows(warehouse.live_sms.read(), "sms_id") == [(2,), (3,)]


def test_assessed_asset_is_removed_from_live_queue(feed, dataset, warehouse):
    views = feed(VIEWS)
    for name, assessed in (
        ("one", []),
        ("two", [image("https://a.test/one", 0.1, [])]),
    ):
        views.deliver([view("a.test", T, html=f"<img src={name}>")])
        load_assets = dataset(dim_images=assessed).assets
        assets.stream_new_assets(
            views.stream(), load_assets, warehouse
        ).awaitTermination()
    assert rows(warehouse.live_queue.read(), "asset_ref") == [("https://a.test/two",)]


def test_lure_visits(spark, feed, run_with_crash, awkward, warehouse):
    feeds = [feed(SMS), feed(VIEWS)]

    def start_query():
        streams = (source.stream() for source in feeds)
        return sms.stream_lure_visits(
            *streams, Dataset(spark, awkward).suspects, warehouse
        )

    run_with_crash(start_query, feeds, warehouse.lure_visits, "upsert")
    assert_tables_equal(
        warehouse.lure_visits.read(), run_sql(awkward, streams_sql.STREAM_LURE_VISITS)
    )


def test_lure_alerts_use_newly_flagged_domains_without_streaming_state(
    feed, dataset, warehouse
):
    messages, views = feed(SMS), feed(VIEWS)
    messages.deliver([message(1, "a.test", T - 59 * MINUTE)])
    load_suspects = warehouse.signals.snapshot_as_of
    streams = (messages.stream(), views.stream())
    query = sms.stream_lure_visits(*streams, load_suspects, warehouse, every=SECOND)
    try:
        query.processAllAvailable()
        flagged = dataset(dim_images=[image("u", 0.9, ["a.test"])]).assets()
        run_domain_signals(flagged, warehouse, T)
        views.deliver([view("a.test", T), view("a.test", T + MINUTE)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(warehouse.lure_visits.read(), "sms_id", "view_ts") == [(1, T)]
    assert not query.lastProgress.stateOperators


def test_date_partitioned_source_can_be_streamed(spark, tmp_path, warehouse):
    inputs = Inputs(spark, str(tmp_path))
    views = arrow_table(schemas.VIEWS, [view("a", T), view("b", T - DAY)])
    pq.write_to_dataset(views, inputs.path(VIEWS), partition_cols=["view_date"])
    traffic.stream_views_5min(inputs.stream(VIEWS), warehouse).awaitTermination()
    assert rows(warehouse.buckets.read(), "domain") == [("a",), ("b",)]
