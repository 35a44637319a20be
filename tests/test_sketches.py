"""Tests that approximate results match exact results within their documented error bounds."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right

import pytest

from tests.support import MINUTE, SECOND, T, rows, run_sql, view, write_inputs
from threatflow.queries import assets, traffic
from threatflow.queries.common_sql import SIGHTINGS, VIEWS


@pytest.fixture(scope="module", params=["awkward", "crowded"])
def folder(request, awkward, tmp_path_factory):
    """Return edge-case inputs, or synthetic views whose users and domains exceed sketch capacity."""
    if request.param == "awkward":
        return awkward
    rng = random.Random(7)
    weights = {"portal": 0.3, "just heavy": 0.011, "just light": 0.004, None: 0.685}
    views = [
        view(
            f"{name or rng.randrange(20_000)}.test",
            view_ts := T - rng.randrange(150) * MINUTE,
            rng.randrange(40_000),
            "<script src=//cdn.test/lib.js></script>",
            ingest_ts=view_ts + (rng.expovariate(0.01) - 5) * SECOND,
        )
        for name in rng.choices(list(weights), list(weights.values()), k=60_000)
    ]
    return write_inputs(tmp_path_factory.mktemp("crowded"), raw_domains_views=views)


def assert_estimates_close(result, exact, num_estimates):
    result, exact = rows(result), rows(exact)
    exact_cols = slice(-num_estimates)
    assert [row[exact_cols] for row in result] == [row[exact_cols] for row in exact]
    for actual, expected in zip(result, exact):
        for estimate, count in zip(actual[-num_estimates:], expected[-num_estimates:]):
            assert abs(estimate - count) <= 0.05 * count


def test_unique_users_roll_up_from_stored_sketches(spark, folder):
    exact_sql = " UNION ALL ".join(
        f"""SELECT domain, '{grain}', date_trunc('{grain}', view_ts)::TIMESTAMP, count(*),
                   count(DISTINCT user_id)
            FROM ({VIEWS}) WHERE view_ts IS NOT NULL GROUP BY ALL"""
        for grain in ("hour", "day", "month")
    )
    assert_estimates_close(
        traffic.approx_unique_users(spark, folder), run_sql(folder, exact_sql), 1
    )


def test_asset_reach(spark, folder):
    exact_sql = f"""SELECT kind, asset_id, count(*), count(DISTINCT domain), count(DISTINCT user_id)
                FROM ({SIGHTINGS}) GROUP BY ALL"""
    assert_estimates_close(
        assets.approx_asset_reach(spark, folder), run_sql(folder, exact_sql), 2
    )


def test_delay_percentiles(spark, folder):
    exact_sql = f"""SELECT ingest_ts::DATE,
                       list_sort(list(floor((epoch_us(ingest_ts) - epoch_us(view_ts)) / 1e6)))
                FROM ({VIEWS}) WHERE view_ts IS NOT NULL GROUP BY ALL"""
    delays_by_day = dict(rows(run_sql(folder, exact_sql)))
    for day, views, *percentiles, max_delay in rows(
        traffic.approx_arrival_delay(spark, folder)
    ):
        sorted_delays = delays_by_day.pop(day)
        assert (views, max_delay) == (len(sorted_delays), sorted_delays[-1])
        for quantile, delay in zip((0.5, 0.95, 0.99), percentiles):
            assert delay in sorted_delays
            assert bisect_left(sorted_delays, delay) / views <= quantile + 0.002
            assert bisect_right(sorted_delays, delay) / views >= quantile - 0.002
    assert not delays_by_day


def test_heavy_hitter_domains(spark, folder):
    exact_sql = f"""SELECT view_ts::DATE AS day, domain, count(*),
                       sum(count(*)) OVER (PARTITION BY day)::BIGINT
                FROM ({VIEWS}) WHERE view_ts IS NOT NULL AND domain IS NOT NULL GROUP BY 1, 2"""
    reported = {
        row[:2]: row[2:] for row in rows(traffic.approx_heavy_domains(spark, folder))
    }
    for day, domain, views, day_views in rows(run_sql(folder, exact_sql)):
        if (day, domain) in reported:
            estimate, total = reported.pop((day, domain))
            assert total == day_views and views >= 0.005 * total >= abs(
                estimate - views
            )
        else:
            assert views < 0.01 * day_views
    assert not reported
