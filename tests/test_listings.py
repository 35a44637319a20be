"""Tests for reading suspicious assets and their domains from versioned dimension tables."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tests.support import T, configured, make_df, rows
from threatflow.plans import assets
from threatflow.sources import schemas

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def judged(spark, *asset_flags):
    records = (
        {
            "asset_id": asset_id,
            "kind": "image",
            "is_suspicious": is_suspicious,
            "domains": [f"{asset_id}.test"],
        }
        for asset_id, is_suspicious in asset_flags
    )
    return make_df(spark, schemas.ASSETS, records)


def make_placements_df(spark, *placements):
    records = (
        {"asset_id": asset_id, "kind": "image", "domain": domain}
        for asset_id, domain in placements
    )
    return make_df(spark, schemas.DATED_PLACEMENTS, records)


def test_listings_scan_each_dimension_once(spark, warehouse, monkeypatch, capsys):
    table = warehouse.assets
    assets.initialize_dimensions(
        judged(spark, ("a", True), ("b", True), ("c", False)), warehouse, T
    )
    table.rows.upsert(judged(spark, ("b", False), ("c", True)))
    table.placements.upsert(
        make_placements_df(spark, ("a", "a.test"), ("a", "new.test"), ("b", "new.test"))
    )
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    with configured(spark, NO_BROADCAST):
        listings_df = assets.read_suspicious_listings(warehouse)
        listings_df.explain()
        actual = rows(listings_df, "asset_id", "domain")
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    assert len(scans) == 2
    assert actual == [("a", "a.test"), ("a", "new.test"), ("c", "c.test")]


def test_listings_keep_duplicate_ids_and_exclude_null_ids(spark, warehouse):
    assets_df = judged(
        spark, ("twice", True), ("twice", True), (None, True), ("unknown", None)
    )
    assets.initialize_dimensions(assets_df, warehouse, T)
    warehouse.assets.rows.upsert(judged(spark, ("unplaced", True)))
    warehouse.assets.placements.upsert(
        make_placements_df(spark, ("unknown", "new.test"))
    )
    actual = rows(assets.read_suspicious_listings(warehouse), "asset_id", "domain")
    assert actual == [("twice", "twice.test")] * 4


@pytest.mark.parametrize("fold_every", [2, 12])
def test_read_with_predicate_matches_filtering_after_read(spark, warehouse, fold_every):
    table = warehouse.assets.rows
    is_flagged = col("is_suspicious")
    table.FOLD_EVERY = fold_every
    initial_rows = [
        ("kept", True),
        ("cleared", True),
        ("raised", False),
        ("gone", True),
        ("blank", True),
    ]
    batches = [
        ([*initial_rows, ("twice", True), ("twice", True), (None, True)], []),
        ([("cleared", False), ("raised", True), ("new", True)], [("gone", None)]),
        ([("blank", None), ("new", False), ("gone", True)], [("kept", None)]),
    ]
    assert rows(table.read(where=is_flagged)) == []
    for upserts, deletes in batches:
        table.upsert(judged(spark, *upserts), judged(spark, *deletes))
        assert (
            rows(table.read(where=is_flagged))
            == rows(table.read().filter(is_flagged))
            != []
        )
