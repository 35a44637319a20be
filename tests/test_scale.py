"""Scalability tests: scan pruning, bounded broadcasts and skew handling."""

from __future__ import annotations

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lag,
    row_number,
    spark_partition_id,
    udf,
)

from tests.support import (
    DAY,
    HOUR,
    T,
    arrow_table,
    assert_tables_equal,
    configured,
    make_df,
    image,
    reopen_warehouse,
    rows,
    list_parquet_files,
    verdict,
    view,
)
from threatflow import Inputs, Warehouse
from threatflow.operators import dimensions, extraction, skew
from threatflow.plans.assets import run_extraction
from threatflow.plans.traffic import load_clean_views, run_views_5min
from threatflow.queries import assets, blocking, traffic
from threatflow.queries.common import Dataset
from threatflow.session import checkpoint_root
from threatflow.sources import schemas
from threatflow.sources.inputs import VERDICTS, VIEWS
from threatflow.sources.landing import LandingTable

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def plan(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def hot(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    rng = random.Random(4)
    records = (
        {
            "key": 0 if row_id % 3 == 0 else rng.randrange(400),
            "id": row_id,
            "value": rng.choice([None, *range(20)]),
        }
        for row_id in range(9_000)
    )
    return make_df(
        spark, {"key": "int", "id": "int", "value": "int"}, records
    ).repartition(8, "id")


def test_traffic_query_prunes_columns_and_pushes_down_time_filters(
    spark, awkward, plan
):
    plan_text = plan(traffic.traffic_anomaly(spark, awkward))
    assert set(re.findall("ReadSchema: (.*)", plan_text)) == {
        "struct<domain:string,view_ts:timestamp>"
    }
    for pushed in re.findall("PushedFilters: (.*)", plan_text):
        assert "GreaterThanOrEqual(view_ts" in pushed and "LessThan(view_ts" in pushed


def test_run_prunes_older_source_partitions(spark, tmp_path, warehouse):
    inputs = Inputs(spark, str(tmp_path))
    views = arrow_table(
        schemas.VIEWS, [view("a", T - HOUR - days * DAY) for days in range(3)]
    )
    pq.write_to_dataset(views, inputs.path(VIEWS), partition_cols=["view_date"])
    # Add a synthetic file with an incompatible schema to yesterday's partition.
    unreadable = arrow_table({"view_ts": "string"}, [{"view_ts": "not a time"}])
    pq.write_table(
        unreadable, f"{inputs.path(VIEWS)}/view_date=2024-01-29/unreadable.parquet"
    )
    run_views_5min(inputs, warehouse, T)
    assert rows(warehouse.buckets.read(), "bucket_ts") == [(T - HOUR,)]


def test_stored_id_takes_slightly_over_32_bytes(spark, warehouse):
    ids = spark.range(5_000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS asset_id"
    )
    warehouse.image_queue.replace(
        make_df(spark, schemas.IMAGE_QUEUE, []).unionByName(ids, True)
    )
    files = list_parquet_files(warehouse.image_queue.location)
    assert 32 < sum(file.stat().st_size for file in files) / 5_000 < 40


def test_stored_buckets_are_sorted_by_time_and_have_statistics(
    spark, awkward, warehouse
):
    run_views_5min(Inputs(spark, awkward), warehouse, T)
    files = [
        pq.ParquetFile(path)
        for path in Path(warehouse.buckets.location).rglob("*.parquet")
    ]
    assert files
    for file in files:
        timestamps = file.read()["bucket_ts"].to_pylist()
        column = file.metadata.row_group(0).column(file.schema.names.index("bucket_ts"))
        assert (
            timestamps == sorted(timestamps) and column.statistics.max == timestamps[-1]
        )


def test_html_is_parsed_once_in_jvm_and_never_shuffled(spark, awkward, plan):
    plan_text = plan(assets.third_party_hosts(spark, awkward))
    assert plan_text.count("regexp_extract_all(html") == 1
    assert not re.search("Python|Arrow|Pandas", re.sub(r"map\(keys.*", "", plan_text))
    assert not re.search(r"\) Exchange\nInput .*html#", plan_text)


@pytest.mark.parametrize("load", [load_clean_views, run_extraction])
def test_load_reads_each_page_once(spark, dataset, warehouse, monkeypatch, load):
    data = dataset(
        raw_domains_views=[view("a", T - n * DAY, html="<img src=a>") for n in range(9)]
    )
    reads = spark.sparkContext.accumulator(0)
    count_read = udf(lambda _: reads.add(1) or True, "boolean").asNondeterministic()
    read = LandingTable.read
    monkeypatch.setattr(
        LandingTable, "read", lambda *args: read(*args).where(count_read("html"))
    )
    load(data, warehouse)
    assert reads.value == 9


def test_aggregating_stored_sightings_does_not_shuffle_asset_id(
    spark, awkward, warehouse, plan
):
    run_extraction(Inputs(spark, awkward), warehouse)
    sightings = warehouse.extracted_assets.read()
    counts = extraction.aggregate_sightings(sightings)
    assert not re.search(r"\) Exchange\nInput .*asset_id#", plan(counts))
    group_cols = ["asset_id", "kind", "asset_ref", "script_type", "domain"]
    assert rows(counts, *group_cols, "sightings") == rows(
        sightings.groupBy(*group_cols).count()
    )


def test_unused_evidence_lists_are_pruned_from_plan(spark, awkward, plan):
    counts = blocking.image_signals(spark, awkward).select(
        "domain", "suspicious_image_count"
    )
    assert "collect_list" not in plan(counts) and "image_url" not in plan(counts)


def test_skew_join_splits_hot_key_between_two_aggregations(spark, hot, plan):
    tiny_partitions = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "64",
    }
    totals = hot.groupBy("key").count()
    with configured(spark, NO_BROADCAST | tiny_partitions):
        plain = hot.join(totals, "key").groupBy("key").agg(F.sum("id"), F.sum("count"))
        split = (
            skew.skew_join(hot, totals, ["key"])
            .groupBy("key")
            .agg(F.sum("id"), F.sum("count"))
        )
        assert sorted(split.collect()) == sorted(plain.collect())
    assert "skew=true" in plan(split, "simple") and "skew=true" not in plan(
        plain, "simple"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_broadcasts_only_small_tables(hot, plan, how):
    lookup = hot.where("key < 200").groupBy("key").count()
    small = skew.lookup_join(hot, lookup, ["key"], how)
    large = skew.lookup_join(hot, lookup, ["key"], how, broadcast_bytes=100)
    with configured(hot.sparkSession, NO_BROADCAST):
        assert "BroadcastHashJoin" in plan(small) and "Broadcast" not in plan(large)
        assert "Generate" not in plan(large)
    for joined in (small, large):
        assert_tables_equal(joined, hot.join(lookup, "key", how))


def test_small_key_batch_filters_stored_table_at_scan(spark, hot, warehouse, plan):
    table = warehouse.live_domains
    domains = hot.select(col("id").cast("string").alias("domain"))
    for batch in (domains, domains.limit(5), domains.limit(9)):
        table.upsert(make_df(spark, schemas.LIVE_DOMAINS, []).unionByName(batch, True))
    with configured(spark, NO_BROADCAST):
        result = table.read(domains.where("domain = '7'"))
        nodes = [line.lstrip(" :+-") for line in plan(result, "simple").splitlines()]
    assert rows(result, "domain") == [("7",)]
    scan_indices = [
        index for index, node in enumerate(nodes) if node.startswith("FileScan")
    ]
    assert len(scan_indices) == 3
    for index in scan_indices:
        preceding = [
            node for node in nodes[:index] if not node.startswith(("Project", "Filter"))
        ]
        assert (
            preceding[-1].startswith("BroadcastHashJoin") and "= 7" in nodes[index - 1]
        )


def find_shuffled_scans(plan_text):
    """Return the FileScan nodes of a query plan that have an Exchange ancestor."""
    exchange_indents, scans = [], []
    for line in plan_text.splitlines():
        node = line.lstrip(" :+-")
        exchange_indents = [
            indent for indent in exchange_indents if indent < len(line) - len(node)
        ]
        if "Exchange" in node:
            exchange_indents.append(len(line) - len(node))
        elif node.startswith("FileScan") and exchange_indents:
            scans.append(node)
    return scans


def test_lookup_does_not_shuffle_dimension_after_reopening_warehouse(
    spark, hot, tmp_path, plan
):
    original = Warehouse(spark, str(tmp_path), key_buckets=3)
    source = hot.selectExpr(
        "string(id) AS asset_id", "'image' AS kind", "string(key) AS domain"
    )
    empty_df = make_df(spark, {**schemas.ASSETS, **schemas.DATED_PLACEMENTS}, [])
    for table in (original.assets.rows, original.assets.placements):
        for batch in (
            source,
            source.where("asset_id LIKE '7%'"),
            source.where("asset_id LIKE '%7'"),
        ):
            table.upsert(empty_df.unionByName(batch, True))
        assert len(list_parquet_files(table.location)) == 3 * 3

    reopened = reopen_warehouse(original)
    expected = source.where("asset_id LIKE '%77%'")
    for table in (reopened.assets.rows, reopened.assets.placements):
        with configured(spark, NO_BROADCAST):
            result = table.read(expected.select(*table.keys))
            plan_text = plan(result, "simple")
            assert rows(result, *table.keys) == rows(expected, *table.keys)
        assert plan_text.count("FileScan") == 3 and "Broadcast" not in plan_text
        assert not find_shuffled_scans(plan_text)
        assert find_shuffled_scans(plan(table.read().repartition(2), "simple"))


def test_joining_rows_to_stored_values_uses_one_shuffle(spark, warehouse, plan):
    table = warehouse.assets.placements

    def make_placements(**ts_by_domain):
        records = [
            {"domain": domain, "known_ts": ts} for domain, ts in ts_by_domain.items()
        ]
        df = make_df(spark, schemas.DATED_PLACEMENTS, records)
        return df.fillna({"asset_id": "a", "kind": "image"})

    table.upsert(make_placements(kept=T, changed=T, gone=T, undated=None))
    table.upsert(make_placements(changed=T - DAY), deleted=make_placements(gone=T))
    with configured(spark, NO_BROADCAST):
        result = table.beside_stored(
            make_placements(kept=T, changed=T, gone=T, undated=T, new=T)
        )
        assert plan(result, "simple").count("Exchange") == 1
        assert rows(
            result.selectExpr("domain", "stored IS NULL AS is_new", "stored.known_ts")
        ) == [
            ("changed", False, T - DAY),
            ("gone", True, None),
            ("kept", False, T),
            ("new", True, None),
            ("undated", False, None),
        ]


def test_large_partial_key_lookup_applies_bloom_filter_before_shuffle(
    spark, warehouse, plan, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    placements = spark.range(40_000).selectExpr(
        "string(id DIV 2) AS asset_id", "'image' AS kind", "string(id) AS domain"
    )
    table = warehouse.assets.placements
    table.upsert(
        make_df(spark, schemas.DATED_PLACEMENTS, []).unionByName(placements, True)
    )
    expected = placements.where("asset_id LIKE '%77'")
    keys = expected.select("asset_id", "kind")
    with configured(spark, NO_BROADCAST):
        result = table.read(keys)
        before_scan = plan(result, "simple").partition("FileScan")[0]
        assert rows(result, *table.keys) == rows(expected, *table.keys)
    assert "BroadcastHashJoin" in before_scan.rpartition("Exchange hashpartitioning")[2]
    assert 400 <= skew.bloom_filter_by_keys(placements, keys, words=50).count() < 800
    assert skew.bloom_filter_by_keys(placements, keys, words=1).count() == 40_000
    assert skew.bloom_filter_by_keys(placements, keys.limit(0), words=1).isEmpty()


def test_merge_verdicts_does_not_collect_domain_lists(spark, awkward, plan):
    data = Dataset(spark, awkward)
    verdicts = dimensions.latest_verdicts(data.read(VERDICTS))
    deduped = dimensions.dedupe_assets(data.tallies())
    assert "collect_" in plan(deduped)
    assert "collect_" not in plan(
        dimensions.merge_verdicts(data.assets(), verdicts, deduped)
    )


def test_skew_safe_windows_match_builtin_windows(spark, hot):
    order = [desc_nulls_last("value"), "id"]
    by_key = Window.partitionBy("key")
    with configured(spark, NO_COALESCING):
        numbered = skew.with_global_row_number(hot, order, "n")
        ranked = skew.with_row_number_by_key(hot, ["key"], order, "n")
        lagged = skew.with_lag_by_key(hot, ["key"], ["id"], ["value"])
    assert rows(numbered) == rows(
        hot.select("*", row_number().over(Window.orderBy(*order)))
    )
    assert rows(ranked, *hot.columns, "n") == rows(
        hot.select("*", row_number().over(by_key.orderBy(*order)))
    )
    assert rows(lagged.selectExpr("id AS own", "previous.*")) == rows(
        hot.select(
            "id", *(lag(name).over(by_key.orderBy("id")) for name in ("id", "value"))
        )
    )


@pytest.mark.parametrize("query", [blocking.block_evidence, blocking.campaign_clusters])
def test_query_scales_linearly_with_domains_per_asset(spark, dataset, query):
    domains = [f"d{i}.test" for i in range(100_000)]
    result = query(spark, dataset(dim_images=[image("u", 0.9, domains)]).folder)
    assert result.toArrow().num_rows == len(domains)


def test_long_domain_lists_are_replayed_without_truncation(dataset):
    domains = [f"d{i:04}.test" for i in range(2_001)]
    data = dataset(
        dim_images=[image("u", 0.1, [None, *domains, *domains])],
        asset_verdicts=[verdict(1, "image", "u", 0.9, T)],
    )
    counts = rows(data.snapshots(T), "domain", "suspicious_image_count")
    assert counts == [(domain, 1) for domain in domains]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_repeated_join_splits_hot_key_and_shuffles_only_other_side(spark, hot, plan):
    lookup = spark.range(300).selectExpr("int(id) AS key", "2 * id AS twice")
    with configured(spark, NO_BROADCAST), skew.repeated_join(hot, "key") as join:
        joined = join(lookup)
        assert_tables_equal(joined, hot.join(lookup, "key"))
        assert (
            plan(joined, "simple").rpartition("\n+- == Initial")[0].count("ENSURE_REQ")
            == 1
        )
        assert (
            joined.where("key = 0").select(spark_partition_id()).distinct().count() > 1
        )
