"""Tests for the assessment job and the full cycle across multiple runs, using synthetic data."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf, substring_index

from tests.support import (
    DAY,
    MINUTE,
    SECOND,
    FileFeed,
    T,
    at,
    image,
    message,
    reopen_warehouse,
    rows,
    count_parquet_rows,
    script,
    list_parquet_files,
    verdict,
    view,
)
from threatflow import InputError, Warehouse
from threatflow.operators import dimensions
from threatflow.plans import assets, blocking, cycle, maintenance
from threatflow.plans.intake import validate_view_files
from threatflow.queries.common import KEYWORD_SCORER
from threatflow.session import run_concurrently
from threatflow.sources.inputs import VIEWS

NEXT_RUN_TS = T + 5 * MINUTE
PAGE = '<img src="/verify.png"><script>grabFields()</script><img src="https://cdn.test/known.png">'
TABLES = {
    "raw_domains_views": [view("a.test", T - MINUTE, html=PAGE)] * 150
    + [view("a.test", T - DAY)],
    "raw_sms": [message(1, "see a.test"), message(2, "see b.test")],
    "dim_images": [
        image("https://cdn.test/known.png", 0.1, ["z.test", None, "z.test"])
    ],
}
LATE_VIEW = view("b.test", T - 2 * DAY, html=PAGE, ingest_ts=T - SECOND)
LAYERS = (
    "buckets profile anomalies extracted_assets image_queue script_queue dim_images dim_scripts "
    "signals image_blocks script_blocks sms_blocks"
).split()


def read_all_layers(warehouse):
    """Return the rows of every layer, with ``source_file`` paths reduced to file names."""

    def read_layer(name):
        df = getattr(warehouse, name).read()
        if "source_file" in df.columns:
            df = df.withColumn("source_file", substring_index("source_file", "/", -1))
        return rows(df)

    read_tasks = (lambda name=name: read_layer(name) for name in LAYERS)
    return dict(zip(LAYERS, run_concurrently(warehouse.spark, *read_tasks)))


@pytest.fixture
def new_feed(spark, dataset, tmp_path_factory):
    """Return a factory for feeds that are seeded with ``TABLES`` and accept more view files."""

    def make_feed():
        feed = FileFeed(
            spark, tmp_path_factory.mktemp("feed"), VIEWS, dataset(**TABLES).folder
        )
        feed.deliver(TABLES[VIEWS])
        return feed

    return make_feed


def test_assets_are_scored_once_and_later_runs_only_add_domains(
    spark, new_feed, warehouse
):
    scored_count = spark.sparkContext.accumulator(0)

    @pandas_udf("double")
    def model(refs: pd.Series) -> pd.Series:
        scored_count.add(len(refs))
        return refs.str.contains("grab") * 0.5

    scorer = dimensions.column_scorer(model)
    feed = new_feed()
    for new_files, run_ts, expected_count in (
        ([], T, 2),
        ([], T, 2),
        ([[LATE_VIEW]], NEXT_RUN_TS, 3),
    ):
        feed.deliver(*new_files)
        assets.run_assessment(feed.inputs, warehouse, run_ts, scorer)
        assert scored_count.value == expected_count

    assets_df = assets.read_stored_assets(warehouse)
    assert rows(assets_df, "asset_ref", "is_suspicious", "domains", "assessed_ts") == [
        ("grabFields()", True, ["a.test", "b.test"], T),
        ("https://a.test/verify.png", False, ["a.test"], T),
        ("https://b.test/verify.png", False, ["b.test"], NEXT_RUN_TS),
        ("https://cdn.test/known.png", False, ["a.test", "b.test", "z.test"], T - DAY),
    ]
    assert warehouse.extracted_assets.read().count() == 151 * 3
    assert dimensions.assessment_queue(feed.inputs.tallies(), assets_df).isEmpty()


def test_restart_skips_processed_files_and_writes_only_new_rows(
    spark, new_feed, warehouse
):
    feed = new_feed()
    assets.run_assessment(feed.inputs, warehouse, T, KEYWORD_SCORER)
    files_before = list_parquet_files(warehouse.location)
    # Corrupt the file but preserve its size and mtime, so only reading it would reveal the change.
    processed_file = feed.folder / "1.parquet"
    processed_file.write_bytes(bytes(processed_file.stat().st_size))
    os.utime(processed_file, (1, 1))
    feed.deliver([view("c.test", T, html="<script>grabFields()</script>")])
    reopened_warehouse = reopen_warehouse(warehouse)
    assets.run_assessment(feed.inputs, reopened_warehouse, NEXT_RUN_TS, KEYWORD_SCORER)

    files_after = list_parquet_files(warehouse.location)
    expected_new_rows = ["check", "notice", "sighting", "placement"]
    assert files_before < files_after and count_parquet_rows(
        files_after - files_before
    ) == len(expected_new_rows)
    catalog_df = spark.table(f"{reopened_warehouse.database}.dim_scripts")
    assert rows(catalog_df, "script_ref", "domains") == [
        ("grabFields()", ["a.test", "c.test"])
    ]


def test_rerunning_extraction_rewrites_only_deliveries_in_range(new_feed, warehouse):
    feed = new_feed()
    table = warehouse.extracted_assets
    assets.extract_new_pages(
        validate_view_files(feed.inputs, warehouse), T, then=lambda _: None
    )
    first_delivery_files = list_parquet_files(table.location)
    feed.deliver([LATE_VIEW, view("c.test", T, html=PAGE)])
    assets.extract_new_pages(
        validate_view_files(feed.inputs, warehouse), NEXT_RUN_TS, then=lambda _: None
    )
    expected_rows = rows(table.read())
    for _ in range(2):
        assets.run_extraction(feed.inputs, warehouse, T - SECOND, T)
        assert rows(table.read()) == expected_rows
    assert first_delivery_files < list_parquet_files(table.location)


def test_cycle_verdicts_are_recorded_in_decision_and_domain_history(
    new_feed, warehouse
):
    midnight = at("2024-01-31")
    with pytest.raises(InputError, match="no decisions"):
        maintenance.record_history(warehouse, midnight)
    cycle.run_cycle(
        new_feed().inputs, warehouse, T, KEYWORD_SCORER, with_messages=False
    )
    for _ in range(2):
        maintenance.record_history(warehouse, midnight)
    warehouse.signals.expire(midnight)
    state = ("a.test", 1, 1, 0.9375)
    validity = (midnight, None, True)
    assert rows(warehouse.decision_history.read()) == [(*state, "critical", *validity)]
    assert rows(warehouse.domain_history.read()) == [(*state, *validity)]


def test_merging_the_same_verdicts_again_writes_nothing(dataset, warehouse):
    data = dataset(
        dim_scripts=[script("s", 0.9, ["a.test"])],
        asset_verdicts=[
            verdict(1, "script", "s", None, T),
            verdict(2, "script", "s", 0.7, NEXT_RUN_TS),
        ],
    )
    for _ in range(2):
        assets.run_verdict_merge(data, data.tallies(), warehouse, T)
        assert warehouse.assets.rows.partitions() == [0, 1]
    assert rows(warehouse.dim_scripts.read(), "threat_score", "assessed_ts") == [
        (None, T)
    ]


def test_resumed_cycle_matches_uninterrupted_cycle(
    spark, new_feed, warehouse, monkeypatch
):
    feeds = new_feed(), new_feed()
    baseline = Warehouse.scratch(spark)

    def crash(*_):
        raise InterruptedError

    def prepare_second_cycle(feed, target):
        cycle.run_cycle(feed.inputs, target, T, KEYWORD_SCORER)
        feed.deliver([LATE_VIEW])
        return feed.inputs

    def run_uninterrupted():
        cycle.run_cycle(
            prepare_second_cycle(feeds[0], baseline),
            baseline,
            NEXT_RUN_TS,
            KEYWORD_SCORER,
        )

    def run_with_crashes():
        inputs = prepare_second_cycle(feeds[1], warehouse)
        for table, write_method in (
            (warehouse.assets.rows, "upsert"),
            (warehouse.signals, "replace_snapshot"),
            (warehouse.sms_blocks, "replace_snapshot"),
        ):
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(table, write_method, crash)
                cycle.run_cycle(inputs, warehouse, NEXT_RUN_TS, KEYWORD_SCORER)
            snapshot_df = warehouse.sms_blocks.snapshot_as_of(NEXT_RUN_TS)
            assert rows(snapshot_df, "snapshot_ts", "severity") == [
                (T, "critical"),
                (T, "none"),
            ]
        cycle.run_cycle(inputs, warehouse, NEXT_RUN_TS, KEYWORD_SCORER)

    run_concurrently(spark, run_uninterrupted, run_with_crashes)
    assert read_all_layers(warehouse) == read_all_layers(baseline)
    # The first run's spike no longer applies: a.test has no traffic baseline for the second
    # run's time of day.
    assert rows(
        cycle.read_cycle_decisions(warehouse, NEXT_RUN_TS),
        "channel",
        "subject",
        "severity",
    ) == [
        ("image", "a.test", "high"),
        ("image", "b.test", "high"),
        ("script", "a.test", "critical"),
        ("script", "b.test", "critical"),
        ("sms", "1", "high"),
        ("sms", "2", "high"),
    ]


def test_blocks_use_latest_signals_and_old_snapshots_expire(dataset, warehouse):
    with pytest.raises(InputError, match="no signals"):
        blocking.run_block_by_image(warehouse, T)
    flagged_df = dataset(dim_images=[image("u", 0.9, ["a.test"])]).assets()
    blocking.run_domain_signals(flagged_df, warehouse, T)
    blocking.run_block_by_image(warehouse, NEXT_RUN_TS)
    assert rows(warehouse.image_blocks.read(), "snapshot_ts", "domain") == [
        (NEXT_RUN_TS, "a.test")
    ]

    next_week_ts = NEXT_RUN_TS + 7 * DAY
    blocking.run_domain_signals(dataset().assets(), warehouse, next_week_ts)
    blocking.run_block_by_image(warehouse, next_week_ts)
    assert warehouse.signals.read().isEmpty()
    assert warehouse.image_blocks.snapshot_as_of().isEmpty()
    assert rows(warehouse.image_blocks.read(), "snapshot_ts") == [(NEXT_RUN_TS,)]
