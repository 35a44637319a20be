"""DuckDB reference SQL for the history and maintenance queries."""

from threatflow.queries.common_sql import (
    ANOMALIES,
    ASSETS,
    BUCKETS,
    CYCLE_RUNS,
    LISTINGS,
    PROFILE,
    RAW_VIEWS,
    SIGHTINGS,
    SMS,
    TODAY,
    VERDICTS,
    T,
    series,
    snapshots_sql,
)
from threatflow.sources import schemas

SIGNAL_SNAPSHOTS = snapshots_sql(series(f"{TODAY} - INTERVAL 30 DAY", TODAY, "1 DAY"))

_AUDITS = f"""
WITH audit AS (
    SELECT ts AS audit_ts, max(slot_ts) AS snapshot_ts
    FROM ({series(f"{T} - INTERVAL 72 HOUR", T, "1 HOUR")})
    JOIN ({CYCLE_RUNS}) ON slot_ts <= ts AND finished_ts <= ts
    WHERE status = 'success' GROUP BY ts
)
SELECT * FROM audit"""
_AUDITED_SLOTS = "SELECT DISTINCT snapshot_ts AS ts FROM audit"

SNAPSHOT_AS_OF = f"{_AUDITS} JOIN ({snapshots_sql(_AUDITED_SLOTS)}) USING (snapshot_ts)"

_PLACEMENTS = f"""
SELECT kind, asset_id, domain, min(ingest_ts) AS known_ts
FROM (
    SELECT kind, asset_id, domain, ingest_ts FROM ({SIGHTINGS})
    UNION ALL
    SELECT kind, asset_id, domain, {TODAY} FROM ({LISTINGS})
)
WHERE domain IS NOT NULL GROUP BY ALL"""

SNAPSHOT_AS_KNOWN = f"""{_AUDITS}
JOIN ({snapshots_sql(_AUDITED_SLOTS, _PLACEMENTS, "known_ts <= ts")}) USING (snapshot_ts)"""

# The evidence status of an asset-domain pair can only change at its known_ts or on a new verdict.
EVIDENCE_LEDGER_JOB = f"""
WITH placement AS MATERIALIZED ({_PLACEMENTS}), verdict AS ({VERDICTS}), moment AS (
    SELECT *, known_ts AS ts FROM placement
    UNION
    SELECT placement.*, assessed_ts FROM placement JOIN verdict USING (kind, asset_id)
), state AS (
    SELECT kind, asset_id, domain, known_ts, ts,
           first(is_suspicious IS true ORDER BY assessed_ts DESC, verdict_id DESC) AS holds
    FROM moment JOIN verdict USING (kind, asset_id)
    WHERE assessed_ts <= ts AND ts BETWEEN known_ts AND {T} GROUP BY ALL
)
SELECT kind, asset_id, domain, known_ts, min(ts) AS valid_from, valid_to
FROM (
    SELECT *, min(if(holds, NULL, ts)) OVER (
        PARTITION BY kind, asset_id, domain ORDER BY ts DESC) AS valid_to
    FROM state
)
WHERE holds GROUP BY ALL"""


def scd2_versions_sql(snapshots: str, tracked_columns: str) -> str:
    return f"""
SELECT domain, {tracked_columns}, min(snapshot_ts) AS valid_from,
       nullif(max(snapshot_ts), {TODAY}) + INTERVAL 1 DAY AS valid_to,
       valid_to IS NULL AS is_current
FROM (
    SELECT *, snapshot_ts - INTERVAL 1 DAY * row_number() OVER (
        PARTITION BY domain, {tracked_columns} ORDER BY snapshot_ts) AS stretch
    FROM ({snapshots})
) GROUP BY domain, {tracked_columns}, stretch"""


DOMAIN_HISTORY = scd2_versions_sql(
    SIGNAL_SNAPSHOTS, "suspicious_image_count, suspicious_script_count, max_threat"
)

DOMAIN_TRENDS = f"""
WITH state AS (
    SELECT snapshot_ts, domain, suspicious_image_count + suspicious_script_count AS asset_count
    FROM ({SIGNAL_SNAPSHOTS})
)
SELECT state.*, max(earlier.snapshot_ts) AS previous_ts,
       state.asset_count - arg_max(earlier.asset_count, earlier.snapshot_ts) AS count_change,
       coalesce(state.asset_count > max(earlier.asset_count), false) AS is_new_high
FROM state LEFT JOIN state earlier
    ON earlier.domain = state.domain AND earlier.snapshot_ts < state.snapshot_ts
GROUP BY 1, 2, 3"""

BLOCKLIST_CHANGES = f"""
WITH listed AS (
    SELECT DISTINCT ts, domain
    FROM (
        SELECT *, lead(assessed_ts, 1, 'infinity') OVER (
            PARTITION BY kind, asset_id ORDER BY assessed_ts, verdict_id) AS until
        FROM ({VERDICTS})
    ) verdict
    JOIN ({LISTINGS}) USING (kind, asset_id)
    JOIN ({series(f"{T} - INTERVAL 7 DAY", T, "5 MINUTE")})
        ON verdict.assessed_ts <= ts AND ts < until
    WHERE verdict.is_suspicious
), listed_before AS (SELECT ts + INTERVAL 5 MINUTE AS ts, domain FROM listed)
SELECT ts AS snapshot_ts, domain, change_type FROM (
    SELECT *, 'added' AS change_type FROM (FROM listed EXCEPT FROM listed_before)
    UNION ALL
    SELECT *, 'removed' FROM (FROM listed_before EXCEPT FROM listed)
) WHERE ts > {T} - INTERVAL 7 DAY AND ts <= {T}"""

VERDICT_FLIPS = f"""
SELECT flip.*, coalesce(list_unique(domains), 0)::INT AS domain_count
FROM (
    SELECT verdict_id, kind, asset_id, assessed_ts, is_suspicious IS true AS now_suspicious,
           model_version, lag(model_version) OVER by_time AS previous_model_version,
           threat_score - lag(threat_score) OVER by_time AS score_change
    FROM (SELECT DISTINCT * FROM ({VERDICTS}))
    WINDOW by_time AS (PARTITION BY kind, asset_id ORDER BY assessed_ts, verdict_id)
    QUALIFY now_suspicious != lag(now_suspicious) OVER by_time
) flip LEFT JOIN ({ASSETS}) USING (kind, asset_id)"""

REPLACE_SNAPSHOT = f"""
SELECT * FROM ({snapshots_sql(series(f"{T} - INTERVAL 7 DAY", T, "1 DAY"))})
WHERE snapshot_ts != {T} - INTERVAL 3 DAY"""

APPLY_RETENTION = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, {cutoff} AS cutoff_ts,
       count(*) FILTER (ts < {cutoff}) AS rows_removed,
       count(*) FILTER (ts >= {cutoff}) AS rows_kept,
       min(ts) FILTER (ts >= {cutoff}) AS oldest_kept_ts
FROM ({timestamps_sql}) stored(ts)"""
    for name, cutoff, timestamps_sql in (
        (
            "agg_domain_views_5min",
            f"{T} - INTERVAL 35 DAY",
            f"SELECT bucket_ts FROM ({BUCKETS})",
        ),
        (
            "agg_domain_hourly_offset",
            f"{TODAY} - INTERVAL 12 MONTH",
            f"SELECT view_date::TIMESTAMP FROM ({PROFILE}) WHERE view_date < {TODAY}",
        ),
        (
            "int_domain_signals",
            f"{T} - INTERVAL 7 DAY",
            f"SELECT snapshot_ts FROM ({SIGNAL_SNAPSHOTS})",
        ),
    )
)

INPUT_QUALITY = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, '{column}' AS column_name, true AS is_present, count(*) AS row_count,
       count(*) - count({column}) AS null_count,
       count(*) FILTER ({column}::VARCHAR = '') AS empty_count,
       count(*) FILTER ({ts_column} >= {T} - INTERVAL {hours} HOUR AND {ts_column} < {T}) AS window_rows,
       window_rows > 0 AS passed
FROM ({source_sql})"""
    for name, source_sql, ts_column, hours in (
        ("raw_domains_views", RAW_VIEWS, "view_ts", 3),
        ("raw_sms", SMS, "received_ts", 1),
    )
    for column in schemas.INPUTS[name]
)


def _quality_report_sql(
    name: str, rows: str, key: str, columns: schemas.Columns, **rules: str
) -> str:
    rules["null_value"] = " OR ".join(f"{column} IS NULL" for column in columns)
    violation_counts = {
        check: f"count(*) FILTER ({predicate})" for check, predicate in rules.items()
    }
    violation_counts["duplicate_key"] = f"count(*) - count(DISTINCT row({key}))"
    return " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, '{check}' AS check_name, count(*) AS row_count,
       {count_expr} AS violations, violations = 0 AS passed
FROM {rows}""" for check, count_expr in violation_counts.items())


_DIMENSION_RULES = {
    "score_range": "threat_score < 0 OR threat_score > 1",
    "flag_mismatch": "is_suspicious != (threat_score >= 0.5)",
    "bad_domains": "domains IS NULL OR len(domains) = 0 OR len(domains) != list_unique(domains)",
}

OUTPUT_QUALITY = " UNION ALL ".join(
    (
        _quality_report_sql(
            "dim_images",
            "dim_images",
            "image_id",
            schemas.DIM_IMAGES,
            **_DIMENSION_RULES,
        ),
        _quality_report_sql(
            "dim_scripts",
            "dim_scripts",
            "script_id",
            schemas.DIM_SCRIPTS,
            **_DIMENSION_RULES,
        ),
        _quality_report_sql(
            "agg_domain_traffic_anomaly",
            f"({ANOMALIES})",
            "run_ts, domain",
            schemas.ANOMALIES,
            flag_mismatch=(
                "is_anomaly != (last_hour_views >= greatest(100, 3 * avg_hourly_views_30d))"
            ),
        ),
    )
)
