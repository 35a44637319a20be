"""Boundary tests for the traffic operators, with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import DAY, HOUR, MINUTE, T, at, make_df, rows, view
from threatflow import AnomalyRule
from threatflow.functions.timegrid import subtract_months, require_slot_aligned
from threatflow.operators import traffic
from threatflow.sources import schemas

RUN_TS = at("2024-01-30 05:10")


def buckets(spark, *entries):
    records = (
        {
            "domain": domain,
            "bucket_ts": bucket_ts,
            "view_date": bucket_ts.date(),
            "views": views,
        }
        for domain, bucket_ts, views in entries
    )
    return make_df(spark, schemas.BUCKETS, records)


@pytest.fixture
def gappy(spark):
    counts = {
        "28 23:30": 4,
        "29 00:10": 1,
        "29 00:25": 2,
        "29 00:30": 8,
        "29 01:10": 16,
    }
    return buckets(
        spark, *(("a", at(f"2024-01-{time}"), views) for time, views in counts.items())
    )


def test_buckets_use_half_open_range_and_exclude_nulls_from_user_count(spark):
    user_by_time = {
        "02:09:59": 5,
        "02:10:00": 1,
        "02:12:00": 1,
        "02:14:59": None,
        "05:10:00": 6,
    }
    views = [
        view("a", at(f"2024-01-30 {time}"), user_id)
        for time, user_id in user_by_time.items()
    ]
    buckets_df = traffic.views_5min(
        make_df(spark, schemas.VIEWS, views), RUN_TS - 3 * HOUR, RUN_TS
    )
    assert rows(buckets_df) == [("a", at("2024-01-30 02:10"), date(2024, 1, 30), 3, 1)]


def test_rolling_hour_uses_time_based_window(gappy):
    totals = rows(traffic.rolling_hour_views(gappy), "bucket_ts", "window_views")
    assert [total for _, total in totals] == [4, 5, 7, 11, 26]


def test_profile_windows_include_last_hour_of_previous_day(gappy):
    profile_df = traffic.hourly_offset_profile(
        gappy, at("2024-01-29"), at("2024-01-30")
    )
    offsets = rows(profile_df, "minute_offset", "sum_views", "cnt_windows")
    assert offsets == [(10, 31, 2), (25, 7, 1), (30, 11, 1)]


@pytest.mark.parametrize(
    ("dense", "aligned", "means"),
    [(False, False, [15.5]), (True, False, [31 / 24]), (False, True, [])],
)
def test_baseline_variants(gappy, dense, aligned, means):
    profile_df = traffic.hourly_offset_profile(
        gappy, at("2024-01-29"), at("2024-01-30"), dense
    )
    baseline_df = traffic.baseline_30d(profile_df, RUN_TS, aligned=aligned)
    assert [mean for (mean,) in rows(baseline_df, "avg_hourly_views_30d")] == means


def test_anomaly_thresholds_are_inclusive_and_configurable(spark):
    cases = {
        "at ratio": (300, 2400, 24),
        "under ratio": (299, 2400, 24),
        "at floor": (100, 240, 24),
        "under floor": (99, 24, 24),
        "no windows": (150, 0, 0),
    }
    last_hour_views = {domain: views for domain, (views, _, _) in cases.items()} | {
        "new": 500,
        None: 500,
    }
    recent_df = buckets(
        spark, *((domain, T - HOUR, views) for domain, views in last_hour_views.items())
    )
    profile_df = make_df(
        spark,
        schemas.TRAFFIC_PROFILE,
        (
            dict(
                zip(
                    schemas.TRAFFIC_PROFILE,
                    ((T - DAY).date(), domain, 10, sum_views, window_count),
                )
            )
            for domain, (_, sum_views, window_count) in cases.items()
        ),
    )

    def get_anomaly_flags(**options):
        anomalies_df = traffic.traffic_anomaly(recent_df, profile_df, T, **options)
        return dict(rows(anomalies_df, "domain", "is_anomaly"))

    default_flags = dict(zip(cases, (True, False, True, False, None)))
    assert get_anomaly_flags() == default_flags
    assert get_anomaly_flags(keep_new=True) == default_flags | {"new": True}
    assert get_anomaly_flags(rule=AnomalyRule(2, 50)) == default_flags | {
        "under ratio": True,
        "under floor": True,
    }


def test_run_times_must_be_slot_aligned_and_default_to_utc():
    assert require_slot_aligned(T.replace(tzinfo=None)) == T
    with pytest.raises(ValueError, match="five-minute grid"):
        require_slot_aligned(T + MINUTE)


def test_subtract_months_clamps_to_month_end():
    assert subtract_months(at("2024-02-29"), 12) == at("2023-02-28")
    assert subtract_months(at("2024-01-31"), 2) == at("2023-11-30")
