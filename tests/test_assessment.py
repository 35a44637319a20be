"""Tests for scoring with failing or capacity-limited models, on synthetic pages and downloads."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import AccumulatorParam
from pyspark.errors import PySparkException

from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    FileFeed,
    T,
    configured,
    fetch,
    make_df,
    picture,
    reopen_warehouse,
    rows,
    script,
    list_parquet_files,
    verdict,
    view,
)
from threatflow import Settings
from threatflow.operators import content, dimensions, logos, scoring
from threatflow.plans import assessment, assets, cycle
from threatflow.plans.content import run_swap_reassessment
from threatflow.plans.intake import validate_view_files
from threatflow.queries.common import KEYWORD_SCORER, PAYLOAD_SCORER
from threatflow.sources import schemas
from threatflow.sources.inputs import BRANDS, LOGOS, IMAGE_PIXELS, VIEWS

SLOT = 5 * MINUTE
# Assessment order: look-alike domains first, then oldest first, with null timestamps last.
PRIORITY_ORDER = ["mimic", "poison", "old", "new", "undated"]
FIRST_SEEN_TIMES = {
    "mimic": T - MINUTE,
    "poison": T - 9 * HOUR,
    "old": T - 5 * HOUR,
    "new": T - HOUR,
}
TABLES = {
    VIEWS: [
        view(
            "payc0.test" if body == "mimic" else f"{body}.test",
            FIRST_SEEN_TIMES.get(body),
            1,
            page,
        )
        for body in PRIORITY_ORDER
        for page in [f"<script>{body}</script>"]
    ],
    BRANDS: [{"brand": "payco", "official_domain": "payco.test"}],
}


def make_failing_scorer(*failing_refs, calls=None, loads=None, batch_rows=1):
    def predict(batch):
        if calls:
            calls.add(len(batch))
        if any(asset.asset_ref in failing_refs for asset in batch):
            raise ValueError("cannot parse")
        return [0.9] * len(batch)

    def load_model():
        if loads:
            loads.add(1)
        return predict

    return scoring.model_scorer(load_model, batch_rows)


def get_assessment_times(warehouse):
    return dict(rows(warehouse.dim_scripts.read(), "script_ref", "assessed_ts"))


def queued(warehouse):
    return dict(rows(warehouse.script_queue.read(), "script_ref", "domains"))


def test_model_loads_once_per_task_and_failures_are_isolated_per_asset(spark):
    loads = spark.sparkContext.accumulator(0)
    records = (
        {"asset_id": str(number), "asset_ref": str(number)} for number in range(900)
    )
    queue_df = make_df(spark, schemas.ASSETS, records)
    scorer = make_failing_scorer("7", "800", loads=loads, batch_rows=8)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        attempts_df = dimensions.try_scorer(queue_df, scorer, T, 0.5)
        attempts = rows(attempts_df, "threat_score", "asset_id", "failure")
    assert loads.value <= max(8, spark.sparkContext.defaultParallelism)
    assert attempts[:2] == [
        (None, name, "ValueError('cannot parse')") for name in ("7", "800")
    ]
    assert [(score, failure) for score, _, failure in attempts[2:]] == [
        (0.9, None)
    ] * 898
    assert dimensions.assess_assets(queue_df, scorer, T).count() == 898


def test_invalid_model_output_fails_asset_but_load_error_fails_job(spark):
    outputs = {
        "none": [None],
        "nan": [float("nan")],
        "silent": [],
        "twice": [1, 1],
        "fine": [1],
    }
    queue_df = make_df(
        spark,
        schemas.ASSETS,
        ({"asset_id": "x", "asset_ref": name} for name in outputs),
    )
    scorer = scoring.model_scorer(
        lambda: lambda batch: outputs[batch[0].asset_ref], batch_rows=1
    )
    assert rows(scorer(queue_df).filter("failure IS NULL"), "asset_ref") == [("fine",)]
    with pytest.raises(PySparkException, match="ZeroDivisionError"):
        scoring.model_scorer(lambda: 1 / 0)(queue_df).collect()


def test_cycle_prioritizes_lookalikes_and_publishes_despite_repeated_asset_failure(
    spark, dataset, tmp_path, warehouse
):
    feed = FileFeed(spark, tmp_path, VIEWS, dataset(**TABLES).folder)
    settings = Settings(scoring_capacity=3)
    failing_scorer = make_failing_scorer("poison")
    feed.deliver(TABLES[VIEWS])
    cycle.run_cycle(feed.inputs, warehouse, T, failing_scorer, settings)
    assert rows(warehouse.script_blocks.snapshot(T), "domain") == [
        ("old.test",),
        ("payc0.test",),
    ]
    assert queued(warehouse).keys() == {"poison", "new", "undated"}

    page = "<script>poison</script><script>undated</script><script>fresh</script>"
    feed.deliver([view("my-payco.test", T, html=page)])
    cycle.run_cycle(feed.inputs, warehouse, T + SLOT, failing_scorer, settings)
    assert queued(warehouse) == {
        "new": ["new.test"],
        "poison": ["my-payco.test", "poison.test"],
    }

    assets.run_assessment(feed.inputs, warehouse, T + 2 * SLOT, make_failing_scorer())
    assert not queued(warehouse) and get_assessment_times(warehouse) == {
        **dict.fromkeys(["mimic", "old"], T),
        **dict.fromkeys(["undated", "fresh"], T + SLOT),
        **dict.fromkeys(["new", "poison"], T + 2 * SLOT),
    }
    failures_df = warehouse.attempts.read().filter("failure LIKE '%cannot parse%'")
    assert rows(failures_df, "assessed_ts", "queue_rank") == [(T, 2), (T + SLOT, 1)]


@pytest.mark.parametrize(
    "write", ["attempts.append", "assets.rows.upsert", "script_queue.replace"]
)
def test_resumed_or_repeated_run_does_not_rescore_assets(
    spark, dataset, warehouse, monkeypatch, write
):
    data = dataset(**TABLES)
    calls = spark.sparkContext.accumulator(0)
    scorer = make_failing_scorer("poison", calls=calls)
    settings = Settings(scoring_capacity=3)
    assets.queue_new_pages(validate_view_files(data, warehouse), T)
    path, _, method = write.rpartition(".")
    table = warehouse.assets.rows if "." in path else getattr(warehouse, path)
    original_write = getattr(table, method)

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, method, write_then_fail)
        cycle.run_priority_assessment(data, warehouse, T, scorer, settings)
    reopened = reopen_warehouse(warehouse)
    for _ in ("resumed", "repeated"):
        assert cycle.run_priority_assessment(data, reopened, T, scorer, settings)
    assert calls.value == reopened.attempts.read().count() == 3
    assert (
        get_assessment_times(reopened) == {"mimic": T, "old": T}
        and reopened.signals.snapshot(T).count() == 2
    )
    assert rows(reopened.ranked_queue.read(), "queue_rank") == [(2,), (4,), (5,)]
    assert queued(reopened).keys() == {"poison", "new", "undated"}


def test_asset_with_external_verdict_is_dequeued_without_scoring(dataset, warehouse):
    data = dataset(
        **TABLES, asset_verdicts=[verdict(1, "script", "mimic", 0.1, T - MINUTE)]
    )
    assets.queue_new_pages(validate_view_files(data, warehouse), T)
    assets.run_verdict_merge(data, data.tallies(), warehouse, T)
    settings = Settings(scoring_capacity=4)
    assert not assessment.work_off_queue(data, warehouse, T, KEYWORD_SCORER, settings)
    assert get_assessment_times(warehouse) == {
        **dict.fromkeys(PRIORITY_ORDER, T),
        "mimic": T - MINUTE,
    }


def test_stale_asset_keeps_verdict_when_reassessment_fails(dataset, warehouse):
    stale_ts = T - 40 * DAY
    data = dataset(
        dim_scripts=[
            script(body, 0.1, [], assessed_ts=stale_ts) for body in PRIORITY_ORDER[:2]
        ]
    )
    for _ in ("run", "repeated"):
        assets.run_reassessment(data, warehouse, T, make_failing_scorer("poison"))
    assert get_assessment_times(warehouse) == {"mimic": T, "poison": stale_ts}
    assert warehouse.attempts.read().count() == 2


def test_large_download_is_fully_scored_in_bounded_batches(
    spark, dataset, warehouse, monkeypatch
):
    class MaxAccumulatorParam(AccumulatorParam):
        zero, addInPlace = staticmethod(int), staticmethod(max)

    url = "https://a.test/lib.js"
    num_parts = 150
    part_bytes = 4 << 20
    data = dataset(
        dim_scripts=[script(url, 0.1, [])], asset_fetches=[fetch(1, url, b"before")]
    )
    download_df = spark.range(num_parts, numPartitions=3).selectExpr(
        f"int({num_parts - 1} - id) AS part",
        f"binary(if(part = 141, 'Fields', '') || repeat('x', {part_bytes} + int(id)) "
        "|| if(part = 140, 'grab', '')) AS payload",
        "if(id = 0, 200, NULL) AS http_status",
        *("2L AS fetch_id", f"'{url}' AS url", "'after' AS content_id"),
        f"TIMESTAMP '{T.isoformat()}' AS fetched_ts",
    )
    warehouse.downloads.append(
        make_df(spark, schemas.DOWNLOADS, []).unionByName(download_df, True)
    )
    for metadata in map(
        pq.read_metadata, list_parquet_files(warehouse.downloads.location)
    ):
        assert (
            max(metadata.row_group(n).num_rows for n in range(metadata.num_row_groups))
            <= 12
        )

    max_batch_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    map_in_arrow = type(download_df).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        def track_batch_sizes(batches):
            return func(max_batch_bytes.add(batch.nbytes) or batch for batch in batches)

        return map_in_arrow(df, track_batch_sizes, schema)

    monkeypatch.setattr(type(download_df), "mapInArrow", spy_map_in_arrow)
    run_swap_reassessment(data, warehouse, T, PAYLOAD_SCORER)
    assert 0 < max_batch_bytes.value < num_parts * part_bytes / 8
    assert rows(warehouse.attempts.read(), "threat_score", "failure") == [
        (0.9375, None)
    ]
    assert rows(warehouse.dim_scripts.read(), "is_suspicious") == [(True,)]


def test_parts_are_read_in_order_and_failures_are_isolated_per_download(spark):
    downloads = {
        "cut": b"_grabFields_",
        "both": b"verify grabFields",
        "none": b"",
        "bad": b"!abc",
    }
    columns = {
        **schemas.ASSETS,
        "fetch_id": "bigint",
        "part": "int",
        "payload": "binary",
    }
    records = [
        {
            "asset_id": name,
            "fetch_id": number,
            "part": part,
            "payload": data[part : part + 1],
        }
        for number, (name, data) in enumerate(downloads.items())
        for part in reversed(range(len(data) or 1))
    ]
    parts_df = make_df(spark, columns, records)

    def get_scores(scorer):
        return dict(
            rows(
                dimensions.try_scorer(parts_df, scorer, T, 0.5),
                "asset_id",
                "threat_score",
            )
        )

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert get_scores(PAYLOAD_SCORER) == dict(
            zip(downloads, (0.9375, 0.9375, 0.125, 0.125))
        )
        failing_scorer = scoring.content_scorer(
            lambda: lambda stream: 1 / (next(stream) != b"!")
        )
        assert get_scores(failing_scorer) == {
            "cut": 1,
            "both": 1,
            "none": 1,
            "bad": None,
        }
    per_part_scorer = dimensions.keyword_scorer({"!": 1.0}, 0.0, column="payload")
    assert get_scores(per_part_scorer) == {"cut": 0, "both": 0, "none": 0, "bad": 1}

    unsplit_records = (
        {"fetch_id": n, "payload": data} for n, data in enumerate(downloads.values())
    )
    fetch_ids_df = parts_df.select("fetch_id").distinct()
    ngram_rows = rows(content.with_byte_grams(fetch_ids_df, parts_df))
    assert ngram_rows == rows(
        content.with_byte_grams(fetch_ids_df, make_df(spark, columns, unsplit_records))
    )
    assert [len(ngrams) for _, ngrams in ngram_rows] == [9, 14, 0, 1]


def test_tiled_logo_matching_agrees_with_numpy_correlation(dataset, monkeypatch):
    monkeypatch.setattr(logos, "PICTURES_PER_TILE", 7)
    monkeypatch.setattr(logos, "LOGOS_PER_TILE", 2)
    data = dataset(
        image_pixels=[
            {
                "picture_id": n,
                "url": f"{n}",
                "fetched_ts": T,
                **picture(n, 1 + n % 3, n % 4 | 1),
            }
            for n in range(40)
        ],
        brand_logos=[{"logo_id": n, "brand": f"{n}", **picture(n)} for n in range(20)],
        protected_brands=[
            {"brand": f"{n}", "official_domain": "a.test"} for n in range(20)
        ],
    )
    grids_df = logos.latest_picture_grids(data.read(IMAGE_PIXELS), T)
    matches_df = logos.with_logo_matches(
        grids_df, data.read(LOGOS), data.read(BRANDS), 0.2
    )
    actual = {
        (int(url), int(logo["brand"])): logo["similarity"]
        for url, matched_logos in rows(matches_df, "url", "copied")
        for logo in matched_logos
    }
    correlations = np.corrcoef([list(picture(n)["pixels"]) for n in range(40)])[:, :20]
    expected = {
        pair: value for pair, value in np.ndenumerate(correlations) if value >= 0.2
    }
    assert actual == pytest.approx(expected) and matches_df.count() == 40
