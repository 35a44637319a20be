"""Data quality checks for raw input tables before a run and for output tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    count,
    count_if,
    expr,
    format_string,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from threatflow.config import DEFAULT_SETTINGS, AnomalyRule
from threatflow.functions.arrays import rows_of
from threatflow.functions.severity import SEVERITIES
from threatflow.functions.timegrid import in_time_range
from threatflow.sources import schemas


@dataclass(frozen=True)
class Expectations:
    """Data quality constraints for an output table.

    Attributes:
        rules: Mapping of rule name to a SQL condition that is true for rows violating the rule.
    """

    table_name: str
    keys: Sequence[str]
    not_null: Collection[str]
    rules: Mapping[str, str] = field(default_factory=dict)

    def violations(self) -> dict[str, Column]:
        has_null = " OR ".join(f"{name} IS NULL" for name in self.not_null) or "false"
        conditions = {"null_value": has_null, **self.rules}
        return {name: expr(condition) for name, condition in conditions.items()}


def anomaly_expectations(rule: AnomalyRule = DEFAULT_SETTINGS.anomaly) -> Expectations:
    threshold = f"greatest({rule.min_views}, {rule.ratio}D * avg_hourly_views_30d)"
    return Expectations(
        "agg_domain_traffic_anomaly",
        keys=["run_ts", "domain"],
        not_null=schemas.ANOMALIES,
        rules={"flag_mismatch": f"is_anomaly != (last_hour_views >= {threshold})"},
    )


def dimension_expectations(
    table_name: str, suspicious_score: float = DEFAULT_SETTINGS.suspicious_score
) -> Expectations:
    key, *value_columns = schemas.INPUTS[table_name]
    return Expectations(
        table_name,
        keys=[key],
        not_null=[key, *value_columns],
        rules={
            "score_range": "threat_score NOT BETWEEN 0 AND 1",
            "flag_mismatch": f"is_suspicious != (threat_score >= {suspicious_score}D)",
            "bad_domains": (
                "domains IS NULL OR size(domains) = 0 "
                "OR size(domains) > size(array_distinct(array_compact(domains)))"
            ),
        },
    )


SIGNAL_EXPECTATIONS = Expectations(
    "int_domain_signals",
    keys=["domain"],
    not_null=["domain", "traffic_anomaly", "signal_count", "max_overall_threat"],
    rules={
        "no_suspicious_asset": "suspicious_image_count + suspicious_script_count = 0"
    },
)
SMS_BLOCK_EXPECTATIONS = Expectations(
    "agg_sms_blocking",
    keys=["sms_id"],
    not_null=["sms_id", "received_ts", "should_block", "severity"],
    rules={"flag_mismatch": "should_block = (severity = 'none')"},
)


def domain_block_expectations(table_name: str) -> Expectations:
    return Expectations(
        table_name,
        keys=["domain"],
        not_null=["domain", "signal_count", "severity"],
        rules={"unknown_severity": f"severity NOT IN {SEVERITIES[1:]}"},
    )


def check_input_quality(
    df: DataFrame,
    table_name: str,
    expected_columns: Collection[str],
    time_column: str,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Report each expected column's presence and completeness, and if ``[start, end)`` has rows."""
    dtypes = dict(df.dtypes)

    def profile_column(name: str) -> Column:
        is_null = col(name).isNull() if name in dtypes else lit(True)
        is_empty = col(name) == "" if dtypes.get(name) == "string" else lit(False)
        return struct(
            lit(name).alias("column_name"),
            lit(name in dtypes).alias("is_present"),
            count("*").alias("row_count"),
            count_if(is_null).alias("null_count"),
            count_if(is_empty).alias("empty_count"),
        )

    in_window = (
        in_time_range(time_column, start, end) if time_column in dtypes else lit(False)
    )
    totals = df.agg(
        array(*map(profile_column, expected_columns)).alias("columns"),
        count_if(in_window).alias("window_rows"),
    )
    return totals.select(
        lit(table_name).alias("table_name"), inline("columns"), "window_rows"
    ).withColumn("passed", expr("is_present AND window_rows > 0"))


def check_output_quality(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Return one row per check with its violation count, computed in a single scan."""
    violations = expectations.violations()
    counts_by_key = df.groupBy(*expectations.keys).agg(
        count("*").alias("row_count"),
        (count("*") - 1).alias("duplicate_key"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    checks = ["duplicate_key", *violations]
    totals = counts_by_key.selectExpr(
        *(f"coalesce(sum({n}), 0) AS {n}" for n in ["row_count", *checks])
    )
    return totals.select(
        lit(expectations.table_name).alias("table_name"),
        "row_count",
        rows_of({"check_name": name, "violations": col(name)} for name in checks),
    ).selectExpr(
        "table_name",
        "check_name",
        "row_count",
        "violations",
        "violations = 0 AS passed",
    )


def enforce_expectations(
    df: DataFrame, expectations: Expectations, is_scan: bool = False
) -> DataFrame:
    """Return ``df`` with assertions that fail on the first violation when it is evaluated.

    Writing the result validates it in the same pass, so an invalid row is never committed. Set
    ``is_scan`` if ``df`` is a plain table scan. Key uniqueness is then checked eagerly on the key
    columns alone, which avoids shuffling the other columns.
    """
    checks = expectations.violations()
    if is_scan:
        key_expectations = Expectations(
            expectations.table_name, expectations.keys, not_null=()
        )
        enforce_expectations(df.select(*expectations.keys), key_expectations).count()
    else:
        checks["duplicate_key"] = (
            count("*").over(Window.partitionBy(*expectations.keys)) > 1
        )
    failed_check = coalesce(
        *(when(condition, name) for name, condition in checks.items())
    )
    message = format_string(
        f"{expectations.table_name} fails the check %s at %s",
        "broken_check",
        to_json(struct(*expectations.keys)),
    )
    return (
        df.withColumn("broken_check", failed_check)
        .filter(assert_true(col("broken_check").isNull(), message).isNull())
        .drop("broken_check")
    )
