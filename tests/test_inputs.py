"""Tests for reading input tables from a directory and from the catalog."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tests.support import DAY, T, make_df, rows, view
from threatflow import Inputs
from threatflow.queries.traffic import views_5min
from threatflow.sources import schemas
from threatflow.sources.inputs import VIEWS
from threatflow.streaming.traffic import stream_views_5min


def test_catalog_tables_are_read_and_streamed_with_the_declared_schema(
    spark, warehouse
):
    stored_schema = {"extra": "string", **schemas.VIEWS, "user_id": "int"}
    views_df = make_df(spark, stored_schema, [view("a", T), view("b", T - DAY)])
    views_df.write.partitionBy("view_date").saveAsTable(
        f"{warehouse.database}.{VIEWS}", format="orc"
    )
    inputs = Inputs(spark, f"catalog:{warehouse.database}")
    assert inputs.require(VIEWS).dtypes == list(schemas.VIEWS.items())
    assert inputs.is_partitioned_by(VIEWS, "view_date")

    stream_views_5min(inputs.stream(VIEWS), warehouse).awaitTermination()
    for buckets_df in (views_5min(spark, inputs.folder), warehouse.buckets.read()):
        assert rows(buckets_df, "domain", "bucket_ts") == [("a", T), ("b", T - DAY)]


def test_partitioning_is_detected_from_partition_directories(spark, tmp_path, dataset):
    (tmp_path / f"{VIEWS}.parquet" / "view_date=2024-01-30").mkdir(parents=True)
    assert Inputs(spark, str(tmp_path)).is_partitioned_by(VIEWS, "view_date")
    assert not dataset().is_partitioned_by(VIEWS, "view_date")


def test_streaming_a_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Inputs(spark, str(tmp_path)).stream(VIEWS)
