"""Tests for data quality checks, using deliberately invalid synthetic tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import T, make_df, message, rows
from threatflow.operators import quality
from threatflow.plans.maintenance import check_inputs
from threatflow.sources.inputs import SMS, VIEWS

COLUMNS = {"key": "string", "value": "int"}
EXPECTATIONS = quality.Expectations(
    "things", ["key"], ["value"], {"negative": "value < 0"}
)


def things(spark, *pairs):
    return make_df(spark, COLUMNS, (dict(zip(COLUMNS, pair)) for pair in pairs))


def test_missing_columns_and_empty_tables_are_reported(dataset):
    data = dataset(raw_sms=[message(1, ""), message(2, None)])
    pq.write_table(
        pq.read_table(data.path(SMS)).drop_columns("received_ts"), data.path(SMS)
    )
    report = {row[:2]: row[2:] for row in rows(check_inputs(data, T))}
    assert report[SMS, "received_ts"] == (False, 2, 2, 0, 0, False)
    assert report[SMS, "raw_text"] == (True, 2, 1, 1, 0, False)
    assert report[VIEWS, "html"] == (True, 0, 0, 0, 0, False)


def test_violations_are_counted(spark):
    df = things(spark, ("a", 1), ("a", -1), ("a", None), (None, 2), (None, 3))
    report = quality.check_output_quality(df, EXPECTATIONS)
    assert dict(rows(report, "check_name", "violations")) == {
        "duplicate_key": 3,
        "negative": 1,
        "null_value": 1,
    }


@pytest.mark.parametrize(
    ("row", "check"),
    [(("a", 2), "duplicate_key"), (("b", None), "null_value"), (("b", -1), "negative")],
)
def test_enforce_expectations_raises_with_failed_check_name(spark, row, check):
    assert rows(
        quality.enforce_expectations(things(spark, ("a", 1)), EXPECTATIONS)
    ) == [("a", 1)]
    with pytest.raises(PySparkException, match=f"things fails the check {check}"):
        quality.enforce_expectations(
            things(spark, ("a", 1), row), EXPECTATIONS
        ).collect()
