"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_inputs
from tests.support import STATE_STORE_PROVIDER_KEY, write_inputs
from threatflow import Warehouse
from threatflow.queries.common import Dataset
from threatflow.session import build_session

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC -Xmn400m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # A time zone with DST and a 45-minute offset exposes any dependency on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedJobs": "10",
            "spark.ui.retainedStages": "10",
            "spark.buffer.pageSize": "1m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    # RocksDB is slow to start, so use the default state store unless a test opts in.
    session.conf.unset(STATE_STORE_PROVIDER_KEY)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at each scale."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a synthetic input directory with ties, duplicates, nulls and boundary timestamps."""
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def dataset(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Dataset]:
    """Return a factory that builds a ``Dataset`` from rows keyed by table name."""
    return lambda **tables: Dataset(
        spark, write_inputs(tmp_path_factory.mktemp("input"), **tables)
    )
