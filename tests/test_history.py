"""Tests comparing the incremental daily merge of the domain history with a full rebuild."""

from __future__ import annotations

from tests.support import DAY, assert_tables_equal, at, make_df, rows
from threatflow.operators.history import domain_history
from threatflow.plans.maintenance import merge_history
from threatflow.sources import schemas

DAYS = [at("2024-01-01") + offset * DAY for offset in range(5)]
# Daily suspicious image counts per domain; 0 means the domain is absent from that day's snapshot.
COUNTS = {
    "returns": [1, 1, 2, 0, 2],
    "stays": [3, 3, 3, 3, 3],
    "leaves": [0, 1, 1, 1, 0],
}


def snapshots(spark, counts, days):
    records = (
        {"snapshot_ts": day, "domain": domain, "suspicious_image_count": count}
        for domain, daily_counts in counts.items()
        for day, count in zip(DAYS, daily_counts)
        if count and day in days
    )
    return make_df(spark, schemas.STATE_SNAPSHOTS, records)


def test_reappearing_domain_starts_a_new_version(spark):
    history_df = domain_history(snapshots(spark, COUNTS, DAYS), DAYS[-1]).filter(
        "domain = 'returns'"
    )
    assert rows(history_df, "valid_from", "valid_to", "is_current") == [
        (DAYS[0], DAYS[2], False),
        (DAYS[2], DAYS[3], False),
        (DAYS[4], None, True),
    ]


def test_incremental_merge_matches_full_rebuild_after_correction_and_stale_retry(
    spark, warehouse
):
    incorrect_counts = {"stays": [9] * 5, "leaves": [1] * 5, "never was": [1] * 5}
    merges = [(COUNTS, day) for day in DAYS[:-1]]
    merges += [
        (incorrect_counts, DAYS[-1]),
        (COUNTS, DAYS[-1]),
        (incorrect_counts, DAYS[1]),
    ]
    for counts, day in merges:
        merge_history(snapshots(spark, counts, [day]), warehouse.domain_history, day)
    expected_df = domain_history(snapshots(spark, COUNTS, DAYS), DAYS[-1])
    assert_tables_equal(warehouse.domain_history.read(), expected_df)
