"""Tests that large page batches are written in bounded tasks and give the same rows as small batches."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id, udf

from tests.support import (
    DAY,
    HOUR,
    SECOND,
    T,
    assert_tables_equal,
    configured,
    image,
    rows,
    run_sql,
    view,
)
from threatflow import Inputs, Warehouse, session
from threatflow.operators import dimensions
from threatflow.plans import assets
from threatflow.plans.intake import validate_view_files
from threatflow.queries.assets_sql import ASSET_ASSESSMENT_JOB
from threatflow.queries.common import KEYWORD_SCORER, Dataset
from threatflow.session import materialize
from threatflow.sources.daily import DeliveryTable
from threatflow.sources.landing import LandingTable
from threatflow.streaming import assets as streams

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
LOAD_JOBS = {
    "extraction": assets.run_extraction,
    "deliveries": assets.load_deliveries,
    "staging": lambda inputs, warehouse: assets.extract_new_pages(
        validate_view_files(inputs, warehouse), T, then=lambda _: None
    ),
}


@pytest.mark.parametrize("load", LOAD_JOBS)
def test_skewed_domain_and_day_is_distributed_across_tasks(
    spark, dataset, warehouse, monkeypatch, load
):
    timestamps = [T - HOUR - n * SECOND for n in range(990)] + [T - DAY] * 10
    data = dataset(
        raw_domains_views=[view("a", ts, html="<img src=a>" * 2) for ts in timestamps]
    )
    rows_read = spark.sparkContext.accumulator(0)
    original_read = LandingTable.read
    count_row_udf = udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        LandingTable,
        "read",
        lambda *args: original_read(*args).filter(count_row_udf("html")),
    )
    monkeypatch.setattr(assets, "PAGES_PER_TASK", 100, raising=False)
    LOAD_JOBS[load](data, warehouse)
    files = Path(warehouse.extracted_assets.location).rglob("*.parquet")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == 2_000 and max(row_counts) < 300
    assert rows_read.value == 1_000


def test_repartitioning_pages_preserves_sightings(spark, dataset, awkward, monkeypatch):
    pages = [
        None,
        "",
        "<p>",
        "<img\rsrc='a\r\nb'\r\n><script>\rx\r\r\ny\r</script><img src=&#13;c>",
    ]
    edge_case_views = [
        view(domain, T - n * DAY, html=page)
        for n, page in enumerate(pages)
        for domain in "ab"
    ]
    for inputs in (
        dataset(raw_domains_views=edge_case_views * 2),
        Inputs(spark, awkward),
    ):
        results = []
        for pages_per_task in (10**9, inputs.read("raw_domains_views").count() - 1):
            monkeypatch.setattr(assets, "PAGES_PER_TASK", pages_per_task)
            warehouse = Warehouse.scratch(spark)
            assets.run_extraction(inputs, warehouse)
            results.append(rows(warehouse.extracted_assets.read()))
        assert results[0] == results[1] != []


def test_new_placements_are_computed_with_one_shuffle(
    spark, awkward, warehouse, monkeypatch, capsys
):
    tallies_df = materialize(Dataset(spark, awkward).tallies())
    table = warehouse.assets
    assets.add_placements(table, tallies_df.filter("kind = 'image'"))
    upserts = []
    monkeypatch.setattr(table.placements, "upsert", upserts.append)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assets.add_placements(table, tallies_df)
        upserts[0].explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    expected_df = dimensions.dated_placements(tallies_df.filter("kind = 'script'"))
    assert rows(upserts[0], *expected_df.columns) == rows(expected_df) != []


def test_earlier_sightings_update_first_seen_without_an_extra_shuffle(
    dataset, warehouse, monkeypatch, capsys
):
    url, upserts = "https://a.test/a", []
    data = dataset(
        raw_domains_views=[
            view("a.test", T - DAY, html=f"<img src={url}><img src=new>")
        ],
        dim_images=[image(url, 0.9, ["a.test"], first_seen_ts=T)],
    )
    assets.open_dimensions(data, warehouse, T)
    monkeypatch.setattr(warehouse.assets.rows, "upsert", upserts.append)
    assets.queue_new_pages(validate_view_files(data, warehouse), T)
    upserts[0].explain()
    assert "Exchange" not in capsys.readouterr().out
    assert rows(upserts[0], "asset_ref", "threat_score", "first_seen_ts") == [
        (url, 0.9, T - DAY)
    ]


def test_stream_filters_assessed_assets_once_per_micro_batch(
    dataset, warehouse, monkeypatch, capsys
):
    data = dataset(
        raw_domains_views=[view("a.test", T, html="<img src=known><img src=new>")],
        dim_images=[image("https://a.test/known", 0.9, ["a.test"])],
    )
    monkeypatch.setattr(
        streams, "add_placements", lambda _, unassessed_df: unassessed_df.explain()
    )
    pages_stream = data.stream("raw_domains_views")
    streams.stream_new_assets(pages_stream, data.assets, warehouse).awaitTermination()
    plan = capsys.readouterr().out
    assert "Scan" in plan and "Join" not in plan
    assert rows(warehouse.live_queue.read(), "asset_ref") == [("https://a.test/new",)]


def test_large_batch_assessment_matches_sql_job(spark, awkward, warehouse, monkeypatch):
    data = Dataset(spark, awkward)
    monkeypatch.setattr(assets, "PAGES_PER_TASK", data.views().count() // 2)
    assets.run_assessment(data, warehouse, T, KEYWORD_SCORER)
    assert_tables_equal(
        assets.read_stored_assets(warehouse), run_sql(awkward, ASSET_ASSESSMENT_JOB)
    )


def test_pages_are_sorted_before_and_after_shuffle(
    dataset, warehouse, monkeypatch, capsys
):
    data = dataset(
        raw_domains_views=[view(domain, T, html="<img src=a>") for domain in "ab" * 5]
    )
    monkeypatch.setattr(assets, "PAGES_PER_TASK", 5)
    monkeypatch.setattr(
        DeliveryTable,
        "replace_deliveries",
        lambda _, sightings_df, *__: sightings_df.explain(),
    )
    assets.load_deliveries(data, warehouse)
    post_shuffle_plan, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Sort [" in post_shuffle_plan and "Sort [" in pre_shuffle_plan


@pytest.mark.parametrize("load", LOAD_JOBS)
def test_each_task_scans_a_bounded_file_split(
    spark, dataset, warehouse, monkeypatch, load
):
    pages = [view("a", T - HOUR, html=f"<img src={n**9}>") for n in range(1_000)]
    data = dataset(raw_domains_views=pages)
    file = Path(data.path("raw_domains_views"))
    pq.write_table(pq.read_table(file), file, row_group_size=50)
    original_read = LandingTable.read
    partition_id_cols = {"source_file": spark_partition_id().cast("string")}
    monkeypatch.setattr(
        LandingTable,
        "read",
        lambda *args: original_read(*args).withColumns(partition_id_cols),
    )
    monkeypatch.setattr(assets, "PAGES_PER_TASK", 500)
    monkeypatch.setattr(
        assets, "SEARCHED_BYTES_PER_TASK", file.stat().st_size // 20, raising=False
    )
    original_max_bytes = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    LOAD_JOBS[load](data, warehouse)
    row_counts = rows(warehouse.extracted_assets.count_by("source_file"), "count")
    assert sum(count for (count,) in row_counts) == 1_000 and max(row_counts) <= (150,)
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == original_max_bytes


@pytest.mark.parametrize(
    ("usual", "bounded"), [("1k", "1k"), ("900b", "900b"), ("1GB", "2048")]
)
def test_bounded_scans_only_lowers_max_partition_bytes_and_restores_it_on_error(
    spark, usual, bounded
):
    with configured(spark, {MAX_PARTITION_BYTES_KEY: usual}):
        with pytest.raises(RuntimeError, match=f"^{bounded}$"), session.bounded_scans(
            spark, 2048
        ):
            raise RuntimeError(spark.conf.get(MAX_PARTITION_BYTES_KEY))
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == usual


@pytest.mark.parametrize("load", LOAD_JOBS)
def test_sightings_are_written_without_a_sort(
    spark, dataset, warehouse, monkeypatch, load
):
    pages = [
        view("a", T - HOUR - n % 3 * DAY, html="<img src=a>" * 40) for n in range(10)
    ]
    table, plans = warehouse.extracted_assets, []

    def spy_insert(sightings_df, overwrite=False):
        statement = f"EXPLAIN INSERT INTO {table.name} SELECT * FROM {{found}}"
        plans.append(
            sightings_df.sparkSession.sql(statement, found=sightings_df).first()[0]
        )
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"
        DeliveryTable._insert(table, sightings_df, overwrite)

    monkeypatch.setattr(table, "_insert", spy_insert)
    monkeypatch.setattr(assets, "PAGES_PER_TASK", 5)
    with configured(spark, {MAX_FILE_WRITERS_KEY: "0"}):
        LOAD_JOBS[load](dataset(raw_domains_views=pages), warehouse)
    post_explode_plan, _ = plans[0].split("Generate explode")
    assert "WriteFiles" in post_explode_plan and "Sort [" not in post_explode_plan
    assert table.read().count() == 400


def test_no_sightings_are_lost_when_partitions_exceed_concurrent_writers(
    dataset, warehouse, monkeypatch
):
    timestamps = [T - n * DAY for n in range(200)]
    data = dataset(
        raw_domains_views=[view("a", ts, html="<img src=a>" * 2) for ts in timestamps]
    )
    monkeypatch.setattr(assets, "PAGES_PER_TASK", 100)
    assets.load_deliveries(data, warehouse)
    assert sorted(rows(warehouse.extracted_assets.read(), "view_ts")) == sorted(
        zip(timestamps * 2)
    )


def test_new_sightings_are_visible_in_caller_session(
    spark, dataset, warehouse, monkeypatch
):
    pages = [view("a", T - n * HOUR, html="<img src=a>") for n in (1, 1, 3, 3)]
    data = dataset(raw_domains_views=pages)
    monkeypatch.setattr(assets, "PAGES_PER_TASK", 2)
    for end_ts, expected_count in ((T - 2 * HOUR, 2), (T, 4)):
        assets.run_extraction(data, warehouse, end_ts - 2 * HOUR, end_ts)
        assert spark.table(warehouse.extracted_assets.name).count() == expected_count


def test_with_concurrent_writers_preserves_other_config_and_drops_temp_view(spark):
    with configured(spark, {MAX_PARTITION_BYTES_KEY: "1k", MAX_FILE_WRITERS_KEY: "0"}):
        result_df = session.with_concurrent_writers(spark.range(3), 7)
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"
    assert [
        result_df.sparkSession.conf.get(key)
        for key in (MAX_PARTITION_BYTES_KEY, MAX_FILE_WRITERS_KEY)
    ] == ["1k", "7"]
    assert rows(result_df) == [(0,), (1,), (2,)]
    assert spark.sql("SHOW VIEWS IN global_temp LIKE 'threatflow_*'").isEmpty()
