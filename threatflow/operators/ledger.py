"""Point-in-time evidence ledger: the intervals in which an asset on a domain justified a block."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest

from threatflow.functions.timegrid import timestamp_lit
from threatflow.operators.dimensions import ASSET_KEY, is_known_at, latest_verdicts
from threatflow.operators.skew import with_row_number_by_key, skew_join, with_lag_by_key
from threatflow.sources import schemas


def suspicious_periods(verdicts: DataFrame, as_of: datetime) -> DataFrame:
    """Return the maximal intervals, ``flagged_ts`` to ``cleared_ts``, when an asset was suspicious.

    Verdicts with the same timestamp are resolved by the highest id, and a null flag counts as not
    suspicious. ``cleared_ts`` is exclusive, and null if the period is still open at ``as_of``.
    """
    known_verdicts = verdicts.filter(col("assessed_ts") <= timestamp_lit(as_of))
    flags = latest_verdicts(
        known_verdicts, col("assessed_ts").alias("since")
    ).selectExpr(*ASSET_KEY, "since", "is_suspicious <=> true AS flag")
    transitions = (
        with_lag_by_key(flags, ASSET_KEY, ["since"], ["flag"])
        .filter("flag != (previous.flag <=> true)")
        .drop("previous")
    )
    # Transitions alternate, so each odd-numbered one opens a period and the next one closes it.
    return (
        with_row_number_by_key(transitions, ASSET_KEY, ["since"], "change_no")
        .groupBy(*ASSET_KEY, expr("(change_no - 1) DIV 2 AS period"))
        .agg(
            F.min("since").alias("flagged_ts"),
            expr("max(if(flag, NULL, since)) AS cleared_ts"),
        )
        .drop("period")
    )


def evidence_ledger(
    placements: DataFrame, periods: DataFrame, as_of: datetime
) -> DataFrame:
    """Join placements to their asset's periods, clipped to start no earlier than ``known_ts``."""
    return (
        skew_join(placements.filter(is_known_at(as_of)), periods, ASSET_KEY)
        .withColumn("valid_from", greatest("known_ts", "flagged_ts"))
        .withColumnRenamed("cleared_ts", "valid_to")
        .filter("valid_to IS NULL OR valid_from < valid_to")
        .select(*schemas.EVIDENCE_LEDGER)
    )


def evidence_at(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Return the ledger rows that justified a block at ``as_of``."""
    as_of_ts = timestamp_lit(as_of)
    has_ended = (col("valid_to") <= as_of_ts).eqNullSafe(True)
    return ledger.filter((col("valid_from") <= as_of_ts) & ~has_ended)
