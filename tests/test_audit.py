"""Tests for the evidence ledger and point-in-time replay.

Pages are synthetic and expected values are computed by hand.
"""

from __future__ import annotations

from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    FileFeed,
    T,
    assert_tables_equal,
    at,
    rows,
    script,
    list_parquet_files,
    verdict,
    view,
)
from threatflow.operators.ledger import evidence_at
from threatflow.plans import assets, audit
from threatflow.queries.common import KEYWORD_SCORER, Dataset

MIDNIGHT = at("2024-01-30")
SKIMMER_SCRIPT = "grabFields()"


def make_skimmer_view(domain, ingest_ts, view_ts=None):
    return view(
        domain, view_ts, html=f"<script>{SKIMMER_SCRIPT}</script>", ingest_ts=ingest_ts
    )


def test_validity_intervals_are_clipped_to_placement_known_ts(dataset, warehouse):
    flagged_ts = T - 3 * DAY
    cleared_ts = T - 2 * HOUR
    reflagged_ts = T - HOUR
    score_history = [
        (0.9, flagged_ts),
        (0.8, T - DAY),
        (0.9, cleared_ts),
        (None, cleared_ts),
        (0.1, reflagged_ts),
        (0.7, reflagged_ts),
        (0.1, T + MINUTE),
    ]
    verdicts = [
        verdict(n, "script", SKIMMER_SCRIPT, *entry)
        for n, entry in enumerate(score_history)
    ]
    data = dataset(
        raw_domains_views=[
            make_skimmer_view("early", T - 9 * DAY),
            make_skimmer_view("early", T),
            make_skimmer_view("listed", T),
            make_skimmer_view("at the clearing", cleared_ts, view_ts=flagged_ts),
            make_skimmer_view("just now", T),
            make_skimmer_view("too late", T + MINUTE, view_ts=flagged_ts),
            make_skimmer_view(None, flagged_ts),
        ],
        dim_scripts=[script(SKIMMER_SCRIPT, 0.1, ["listed", "early", None, "listed"])],
        asset_verdicts=verdicts * 2,
    )
    files_per_run = []
    for _ in ("run", "rerun"):
        audit.run_evidence_ledger(data, data.tallies(), warehouse, T)
        files_per_run.append(list_parquet_files(warehouse.assets.placements.location))
        ledger_df = warehouse.evidence_ledger.read()
        assert rows(ledger_df, "domain", "known_ts", "valid_from", "valid_to") == [
            ("at the clearing", cleared_ts, reflagged_ts, None),
            ("early", T - 9 * DAY, flagged_ts, cleared_ts),
            ("early", T - 9 * DAY, reflagged_ts, None),
            ("just now", T, T, None),
            ("listed", MIDNIGHT, MIDNIGHT, cleared_ts),
            ("listed", MIDNIGHT, reflagged_ts, None),
        ]
    assert files_per_run[0] == files_per_run[1]


def test_replay_of_internal_verdicts_excludes_domains_ingested_after_snapshot(
    spark, dataset, tmp_path, warehouse
):
    feed = FileFeed(spark, tmp_path, "raw_domains_views", dataset().folder)
    views_by_run_ts = {
        T: [make_skimmer_view("first", T - MINUTE)],
        T
        + 2
        * HOUR: [
            make_skimmer_view("first", T + 2 * HOUR),
            make_skimmer_view("second", T + 2 * HOUR, T - DAY),
        ],
        T + 3 * HOUR: [make_skimmer_view("third", T + 3 * HOUR)],
    }
    for run_ts, views in views_by_run_ts.items():
        feed.deliver(views)
        assets.run_assessment(feed.inputs, warehouse, run_ts, KEYWORD_SCORER)
    replayed_df = audit.replay_signals(
        feed.inputs, warehouse, [T - MINUTE, T + HOUR, T + 2 * HOUR]
    )
    assert rows(replayed_df, "snapshot_ts", "domain", "max_threat") == [
        (T + HOUR, "first", 0.9375),
        (T + 2 * HOUR, "first", 0.9375),
        (T + 2 * HOUR, "second", 0.9375),
    ]


def test_ledger_matches_replay_at_each_snapshot(spark, awkward, warehouse):
    data = Dataset(spark, awkward)
    snapshot_times = [T - 40 * DAY, T - 3 * DAY, MIDNIGHT, T - HOUR, T]
    audit.run_evidence_ledger(data, data.tallies(), warehouse, T)
    replayed_df = audit.replay_signals(data, warehouse, snapshot_times).cache()
    for snapshot_ts in snapshot_times:
        expected_df = replayed_df.filter(
            replayed_df.snapshot_ts == snapshot_ts
        ).selectExpr(
            "domain", "suspicious_image_count + suspicious_script_count AS count"
        )
        active_evidence_df = evidence_at(warehouse.evidence_ledger.read(), snapshot_ts)
        assert_tables_equal(active_evidence_df.groupBy("domain").count(), expected_df)
    assert not replayed_df.unpersist().isEmpty()
