"""Point-in-time reconstruction of domain state by replaying the verdict log.

Verdicts are first deduplicated to the latest per asset and requested time. The window partitions
below therefore hold at most one row per requested time, regardless of how often an asset was
assessed or how many assets a domain has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    size,
    unix_micros,
    when,
)

from threatflow.functions.arrays import distinct_non_null, rows_of
from threatflow.functions.timegrid import (
    EPOCH,
    SLOTS_PER_HOUR,
    as_utc,
    from_micros,
    timestamp_lit,
    timestamp_array_lit,
    next_slot_index,
    period_index,
    period_start,
    require_slot_aligned,
    to_slot_index,
    get_time_bounds,
)
from threatflow.operators.dimensions import ASSET_KEY, domain_count, latest_verdicts
from threatflow.operators.skew import explode_chunks, skew_join, with_lag_by_key
from threatflow.operators.sms import extract_sms_domains


def domain_state_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarize a domain's suspicious assets."""
    return [
        expr("count_if(kind = 'image') AS suspicious_image_count"),
        expr("count_if(kind = 'script') AS suspicious_script_count"),
        F.max("threat_score").alias("max_threat"),
    ]


def join_asset_domains(
    df: DataFrame, assets: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join ``df`` to the asset dimension, adding ``extra_columns``, and explode it by domain.

    Long domain arrays are chunked and repartitioned first, so that no single task has to cross all
    rows of a widely used library with all of its domains.
    """
    asset_domains = assets.select(*ASSET_KEY, *extra_columns, "domains")
    chunks = explode_chunks(asset_domains, "domains", distinct_non_null("domains"))
    joined = skew_join(chunks, df, ASSET_KEY).repartition("asset_id", "slice_start")
    return joined.withColumn("domain", explode("domains")).drop(
        "domains", "slice_start"
    )


def _search_sorted(ts: Column, times: Sequence[datetime]) -> Column:
    """Return the index of the first element of the ascending ``times`` at or after ``ts``."""
    return size(F.filter(timestamp_array_lit(times), lambda time: time < ts))


def signal_snapshots(
    verdicts: DataFrame, assets: DataFrame, times: Sequence[datetime]
) -> DataFrame:
    """Return the suspect domains as of each of ``times``, using the verdicts known at that time.

    ``assets`` has either a ``domains`` array that is valid at all times, or one row per
    ``domain`` that is valid from its ``known_ts``.
    """
    listings = historical_listings(verdicts, assets, times)
    return listings.groupBy("snapshot_ts", "domain").agg(*domain_state_aggregates())


def historical_listings(
    verdicts: DataFrame, assets: DataFrame, times: Sequence[datetime]
) -> DataFrame:
    """Return one row per suspicious asset and domain as of each ``snapshot_ts`` in ``times``."""
    times = sorted(set(map(as_utc, times)))
    known_verdicts = verdicts.filter(
        col("assessed_ts") <= timestamp_lit(max(times, default=EPOCH))
    )
    effective_verdicts = latest_verdicts(
        known_verdicts, _search_sorted(col("assessed_ts"), times).alias("since")
    )
    asset_window = Window.partitionBy("asset_id", "kind").orderBy("since")
    until = lead("since", default=len(times)).over(asset_window)
    intervals = effective_verdicts.withColumn("until", until).filter(
        "is_suspicious AND since < until"
    )
    if "domains" in assets.columns:
        domain_intervals = join_asset_domains(
            intervals, assets, "asset_ref", "is_inline"
        )
    else:
        known_since = greatest("since", _search_sorted(col("known_ts"), times))
        domain_intervals = skew_join(assets, intervals, ASSET_KEY).withColumn(
            "since", known_since
        )
    return (
        domain_intervals.filter("since < until")
        .withColumn("position", expr("explode(sequence(since, until - 1))"))
        .withColumn("snapshot_ts", get(timestamp_array_lit(times), "position"))
    )


def visible_snapshots(
    runs: DataFrame, audit_times: Sequence[datetime]
) -> dict[datetime, datetime]:
    """Map each audit time to the latest slot whose run had succeeded by then, if there is one."""
    audit_times = sorted(set(map(as_utc, audit_times)))
    first_visible_index = _search_sorted(
        greatest("slot_ts", "finished_ts"), audit_times
    )
    # Collects at most one row per audit time, plus one for runs that finished after all of them.
    latest_slots = dict(
        runs.filter("status = 'success' AND finished_ts IS NOT NULL")
        .groupBy(first_visible_index)
        .agg(unix_micros(F.max("slot_ts")))
        .collect()
    )
    return {
        audit_ts: from_micros(max(visible_slots))
        for index, audit_ts in enumerate(audit_times)
        if (
            visible_slots := [
                slot for since, slot in latest_slots.items() if since <= index
            ]
        )
    }


def snapshot_as_of(
    verdicts: DataFrame,
    assets: DataFrame,
    runs: DataFrame,
    audit_times: Sequence[datetime],
) -> DataFrame:
    """Return the domain state visible to consumers at each audit time, based on successful runs."""
    slot_by_audit = visible_snapshots(runs, audit_times)
    audit_ts = timestamp_array_lit(slot_by_audit.keys())
    slot_ts = timestamp_array_lit(slot_by_audit.values())
    audits = arrays_zip(audit_ts.alias("audit"), slot_ts.alias("slot"))
    matching_audits = F.filter(
        audits, lambda audit: audit["slot"] == col("snapshot_ts")
    )
    snapshots = signal_snapshots(verdicts, assets, list(slot_by_audit.values()))
    return snapshots.select(explode(matching_audits["audit"]).alias("audit_ts"), "*")


def listing_changes(
    verdicts: DataFrame,
    assets: DataFrame,
    last_run_ts: datetime,
    after: datetime | None = None,
) -> DataFrame:
    """Return each domain's ``is_listed`` changes by five-minute ``slot``, up to ``last_run_ts``.

    All history up to ``after`` is collapsed into the slot of ``after``.
    """
    slot = next_slot_index("assessed_ts")
    if after is not None:
        slot = greatest(slot, lit(to_slot_index(after)))
    known_verdicts = verdicts.filter(col("assessed_ts") <= timestamp_lit(last_run_ts))
    flag = expr("int(is_suspicious <=> true)")
    delta = flag - lag(flag, default=0).over(
        Window.partitionBy(*ASSET_KEY).orderBy("slot")
    )
    deltas = (
        latest_verdicts(known_verdicts, slot.alias("slot"))
        .withColumn("step", delta)
        .filter("step != 0")
    )
    cumulative_window = Window.partitionBy("domain").orderBy("slot")
    return (
        join_asset_domains(deltas, assets)
        .groupBy("domain", "slot")
        .agg(F.sum("step").alias("step"))
        .withColumn("suspicious_assets", F.sum("step").over(cumulative_window))
        .filter("(suspicious_assets > 0) != (suspicious_assets - step > 0)")
        .selectExpr("domain", "slot", "suspicious_assets > 0 AS is_listed")
    )


def blocklist_changes(
    verdicts: DataFrame, assets: DataFrame, after: datetime, last_run_ts: datetime
) -> DataFrame:
    """Return the suspect list's additions and removals for snapshots in ``(after, last_run_ts]``.

    The cost scales with the number of changes, because the snapshots are never materialized.
    """
    changes = listing_changes(
        verdicts, assets, require_slot_aligned(last_run_ts), require_slot_aligned(after)
    )
    return changes.filter(col("slot") > to_slot_index(after)).select(
        period_start(col("slot")).alias("snapshot_ts"),
        "domain",
        expr("if(is_listed, 'added', 'removed') AS change_type"),
    )


# A set of runs within one clock hour is encoded as a bitmask, with the first run as the lowest bit.
# A message evaluated by twelve runs then needs two rows instead of twelve.
_ALL_RUNS_MASK = (1 << SLOTS_PER_HOUR) - 1


def _hour_of(slot: Column) -> Column:
    return floor(slot / SLOTS_PER_HOUR)


def _run_mask_from(slot: Column) -> Column:
    """Return the bitmask of the run at ``slot`` and all later runs in the same hour."""
    position = pmod(slot, SLOTS_PER_HOUR).cast("int")
    return call_function("shiftleft", lit(_ALL_RUNS_MASK), position).bitwiseAND(
        _ALL_RUNS_MASK
    )


def _first_run_ts(mask_column: str) -> Column:
    """Return the time of the earliest run in a bitmask for the row's ``hour``, or null if empty."""
    position = expr(f"bit_count(({mask_column} & -{mask_column}) - 1)")
    return when(
        col(mask_column) != 0, period_start(col("hour") * SLOTS_PER_HOUR + position)
    )


def _listed_run_masks(changes: DataFrame, domain_hours: DataFrame) -> DataFrame:
    """Return, for each domain and hour, the bitmask of runs in which the domain was listed.

    A domain's changes alternate between listed and unlisted, so each one toggles all later runs.
    Runs in the same hour are toggled by XOR with the change's mask, and runs in later hours by the
    parity of the number of preceding changes.
    """
    slot = col("slot")
    toggles = changes.select(
        "domain", _hour_of(slot).alias("hour"), _run_mask_from(slot).alias("mask")
    )
    hourly_toggles = (
        toggles.unionByName(domain_hours, allowMissingColumns=True)
        .groupBy("domain", "hour")
        .agg(
            count("mask").alias("changes"),
            expr("coalesce(bit_xor(mask), 0) AS toggled"),
        )
    )
    domain_window = Window.partitionBy("domain").orderBy("hour")
    prior_changes = F.sum("changes").over(domain_window) - col("changes")
    total_changes = F.sum("changes").over(
        domain_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return hourly_toggles.select(
        "domain",
        "hour",
        col("toggled")
        .bitwiseXOR((prior_changes % 2 * _ALL_RUNS_MASK).cast("int"))
        .alias("listed"),
        (total_changes % 2 == 1).alias("is_listed_at_end"),
    )


def sms_blocking_replay(
    sms: DataFrame, verdicts: DataFrame, assets: DataFrame, last_run_ts: datetime
) -> DataFrame:
    """Replay per-message blocking up to ``last_run_ts``, using the verdicts known at each run."""
    last_run_ts = require_slot_aligned(last_run_ts)
    last_hour, last_position = divmod(to_slot_index(last_run_ts), SLOTS_PER_HOUR)
    first_slot = period_index("received_ts") + 1
    hourly_masks = rows_of(
        [
            {"hour": _hour_of(first_slot), "judged": _run_mask_from(first_slot)},
            {
                "hour": _hour_of(first_slot) + 1,
                "judged": _run_mask_from(first_slot).bitwiseXOR(_ALL_RUNS_MASK),
            },
        ]
    )
    elapsed_runs_mask = (
        when(col("hour") < last_hour, _ALL_RUNS_MASK)
        .when(col("hour") == last_hour, (2 << last_position) - 1)
        .otherwise(0)
    )
    mentions = (
        extract_sms_domains(sms.filter(col("received_ts") < timestamp_lit(last_run_ts)))
        .select("sms_id", "domain", hourly_masks)
        .withColumn("judged", col("judged").bitwiseAND(elapsed_runs_mask))
        .filter("judged != 0")
    )
    earliest_ts, _ = get_time_bounds(sms, "received_ts") or (last_run_ts, last_run_ts)
    changes = listing_changes(verdicts, assets, last_run_ts, after=earliest_ts)
    listed_masks = _listed_run_masks(changes, mentions.select("domain", "hour"))
    return (
        skew_join(mentions, listed_masks, ["domain", "hour"])
        .groupBy("sms_id", "hour")
        .agg(
            expr("bit_or(judged) AS judged"),
            expr("bit_or(judged & listed) AS blocked"),
            expr("bool_or(is_listed_at_end) AS is_listed_at_end"),
        )
        .groupBy("sms_id")
        .agg(
            expr("int(sum(bit_count(judged))) AS runs_judged"),
            expr("int(sum(bit_count(blocked))) AS runs_blocked"),
            F.min(_first_run_ts("judged")).alias("first_judged_ts"),
            F.min(_first_run_ts("blocked")).alias("first_blocked_ts"),
            expr("bool_or(is_listed_at_end) AND max(blocked) = 0 AS missed"),
        )
    )


def verdict_flips(verdicts: DataFrame, assets: DataFrame) -> DataFrame:
    """Return verdicts that reverse the asset's previous one. A null flag means not suspicious."""
    verdict_log = verdicts.distinct().withColumn(
        "now_suspicious", expr("is_suspicious <=> true")
    )
    flips = with_lag_by_key(
        verdict_log,
        ASSET_KEY,
        order=["assessed_ts", "verdict_id"],
        values=["now_suspicious", "model_version", "threat_score"],
    ).filter("now_suspicious != previous.now_suspicious")
    domain_counts = assets.select(*ASSET_KEY, domain_count().alias("domain_count"))
    return skew_join(flips, domain_counts, ASSET_KEY, "left").selectExpr(
        "verdict_id",
        *ASSET_KEY,
        "assessed_ts",
        "now_suspicious",
        "model_version",
        "previous.model_version AS previous_model_version",
        "threat_score - previous.threat_score AS score_change",
        "coalesce(domain_count, 0) AS domain_count",
    )
