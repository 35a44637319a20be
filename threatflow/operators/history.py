"""SCD Type 2 history and trends of suspect domains, built from daily snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lit, struct, when

from threatflow.functions.arrays import rows_of
from threatflow.functions.timegrid import DAY, timestamp_lit, add_duration
from threatflow.sources import schemas

TRACKED_COLUMNS = tuple(schemas.DOMAIN_STATE)


def domain_history(
    snapshots: DataFrame,
    last: datetime,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Build the SCD Type 2 history from the daily snapshots up to and including ``last``.

    A version ends on the first day that a tracked column changes or the domain is absent.
    """
    window = Window.partitionBy("domain").orderBy("snapshot_ts")
    is_same_version = (
        lag(struct(add_duration("snapshot_ts", DAY), *tracked_columns))
        .over(window)
        .eqNullSafe(struct("snapshot_ts", *tracked_columns))
    )
    last_day = F.max("snapshot_ts")
    versions = (
        snapshots.filter(col("snapshot_ts") <= timestamp_lit(last))
        .withColumn("is_first_day", ~is_same_version)
        .withColumn(
            "valid_from",
            F.max(expr("if(is_first_day, snapshot_ts, NULL)")).over(window),
        )
        .groupBy("domain", *tracked_columns, "valid_from")
        .agg(
            when(last_day < timestamp_lit(last), add_duration(last_day, DAY)).alias(
                "valid_to"
            )
        )
    )
    return versions.withColumn("is_current", col("valid_to").isNull())


def history_changes(
    history: DataFrame,
    snapshot: DataFrame,
    as_of: datetime,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Return the version changes that apply ``snapshot`` to a history not extending past ``as_of``.

    Reruns for the same day are idempotent: the same snapshot produces no changes, and a corrected
    one reopens or rewrites versions. Rows with ``is_withdrawn`` set must be deleted.
    """
    snapshot_ts = timestamp_lit(as_of)
    version = struct(struct(*tracked_columns).alias("state"), "valid_from", "valid_to")
    stored_versions = (
        history.filter(col("is_current") | (col("valid_to") == snapshot_ts))
        .groupBy("domain")
        .agg(
            F.max(when(col("valid_from") < snapshot_ts, version)).alias("earlier"),
            F.max(when(col("valid_from") == snapshot_ts, version)).alias("today"),
        )
    )
    snapshot_states = snapshot.select("domain", struct(*tracked_columns).alias("state"))
    has_changed = ~col("earlier.state").eqNullSafe(col("state"))
    prior_version = col("earlier").withField("valid_to", when(has_changed, snapshot_ts))
    new_version = when(
        has_changed & col("state").isNotNull(),
        struct(
            "state",
            snapshot_ts.alias("valid_from"),
            expr("timestamp(NULL) AS valid_to"),
        ),
    )
    version_pairs = rows_of(
        [
            {"old": col("earlier"), "new": prior_version},
            {"old": col("today"), "new": new_version},
        ]
    )
    return (
        stored_versions.join(snapshot_states, "domain", "full")
        .select("domain", version_pairs)
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "domain",
            "new.state.*",
            "coalesce(new.valid_from, old.valid_from) AS valid_from",
            "new.valid_to",
            "new.valid_to IS NULL AS is_current",
            "new IS NULL AS is_withdrawn",
        )
    )


def domain_trends(snapshots: DataFrame) -> DataFrame:
    """Compute the change in each domain's suspicious asset count since its previous snapshot."""
    window = Window.partitionBy("domain").orderBy("snapshot_ts")
    asset_count = col("suspicious_image_count") + col("suspicious_script_count")
    previous_max = F.max(asset_count).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return snapshots.select(
        "snapshot_ts",
        "domain",
        asset_count.alias("asset_count"),
        lag("snapshot_ts").over(window).alias("previous_ts"),
        (asset_count - lag(asset_count).over(window)).alias("count_change"),
        coalesce(asset_count > previous_max, lit(False)).alias("is_new_high"),
    )
