"""Tests that compare every query with an exact result against its reference SQL."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_tables_equal, run_sql
from threatflow.queries.catalog import all_queries

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
    )
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def folders(data_dir, awkward):
    return {"sample": str(data_dir / "sf0.001"), "awkward": awkward}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield futures for the selected queries, run concurrently as they mostly wait on small inputs."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    ]

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_query, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize(
    "name", [name for name, statement in SQL_STATEMENTS.items() if statement]
)
def test_query_matches_its_sql(results, folders, name, tables):
    expected = run_sql(folders[tables], SQL_STATEMENTS[name])
    assert_tables_equal(results[name, tables].result(), expected)
    assert expected.num_rows > 0 or tables == "sample"


def test_only_separately_tested_queries_lack_reference_sql():
    assert {name for name, statement in SQL_STATEMENTS.items() if not statement} == {
        "approx_arrival_delay",
        "approx_asset_reach",
        "approx_heavy_domains",
        "approx_unique_users",
        "domain_name_risk_model",
        "fetch_asset_content",
        "image_content_assessment",
        "image_url_threat_model",
        "input_file_quality",
        "script_threat_model",
        "script_variants",
        "sms_evasive_domains",
        "traffic_baseline_model",
    }
