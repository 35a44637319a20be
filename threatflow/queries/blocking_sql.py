"""DuckDB reference SQL for the suspect domain queries."""

from threatflow.queries import common_sql
from threatflow.queries.common_sql import (
    ANOMALIES,
    ASSESSED_ASSETS,
    ASSETS,
    LISTINGS,
    SIGHTINGS,
    SIGNALS,
    VIEWS,
    signals_sql,
)
from threatflow.queries.sms_sql import sms_blocks_sql

_IMAGE_EVIDENCE_COLUMNS = (
    "domain, suspicious_image_count, max_image_threat, image_ids, image_urls"
)
_SCRIPT_EVIDENCE_COLUMNS = (
    "domain, suspicious_script_count, max_script_threat, has_inline_suspect, "
    "script_ids, script_refs"
)
_SEVERITY_LEVELS = "['low', 'medium', 'high', 'critical']"

IMAGE_SIGNALS = f"SELECT {_IMAGE_EVIDENCE_COLUMNS} FROM ({SIGNALS}) WHERE suspicious_image_count > 0"

SCRIPT_SIGNALS = f"SELECT {_SCRIPT_EVIDENCE_COLUMNS} FROM ({SIGNALS}) WHERE suspicious_script_count > 0"

SUSPECT_DOMAINS = common_sql.SUSPECT_DOMAINS

DOMAIN_SIGNALS_JOB = SIGNALS


def _blocks_sql(signals: str, kind: str) -> str:
    evidence_columns = (
        _IMAGE_EVIDENCE_COLUMNS if kind == "image" else _SCRIPT_EVIDENCE_COLUMNS
    )
    escalation_condition = (
        "traffic_anomaly"
        if kind == "image"
        else "(traffic_anomaly OR has_inline_suspect)"
    )
    score_column = f"max_{kind}_threat"
    return f"""
SELECT snapshot_ts, {evidence_columns}, traffic_anomaly, signal_count, has_both_image_and_script,
       CASE WHEN signal_count >= 3 OR ({score_column} >= 0.9 AND {escalation_condition}) THEN 'critical'
            WHEN has_both_image_and_script OR {score_column} >= 0.9 THEN 'high'
            WHEN {score_column} >= 0.7 THEN 'medium' ELSE 'low' END AS severity
FROM ({signals}) WHERE suspicious_{kind}_count > 0"""


BLOCK_BY_IMAGE_JOB = _blocks_sql(SIGNALS, "image")

BLOCK_BY_SCRIPT_JOB = _blocks_sql(SIGNALS, "script")


def decisions_sql(signals: str) -> str:
    return f"""
WITH signal AS MATERIALIZED ({signals})
SELECT snapshot_ts, 'image' AS channel, domain AS subject, true AS should_block, signal_count,
       severity
FROM ({_blocks_sql("FROM signal", "image")})
UNION ALL
SELECT snapshot_ts, 'script', domain, true, signal_count, severity
FROM ({_blocks_sql("FROM signal", "script")})
UNION ALL
SELECT snapshot_ts, 'sms', sms_id::VARCHAR, should_block, max_signal_count, severity
FROM ({sms_blocks_sql("FROM signal")})"""


def blocklist_sql(signals: str) -> str:
    return f"""
WITH signal AS MATERIALIZED ({signals})
SELECT domain, image.severity AS image_severity, script.severity AS script_severity,
       {_SEVERITY_LEVELS}[greatest(list_position({_SEVERITY_LEVELS}, image.severity),
                          list_position({_SEVERITY_LEVELS}, script.severity))] AS severity,
       signal.signal_count, combined_threat
FROM signal
LEFT JOIN ({_blocks_sql("FROM signal", "image")}) image USING (domain)
LEFT JOIN ({_blocks_sql("FROM signal", "script")}) script USING (domain)"""


THREAT_CYCLE_JOB = decisions_sql(signals_sql(ASSESSED_ASSETS))

DOMAIN_BLOCKLIST = blocklist_sql(SIGNALS)

BLOCK_EVIDENCE = f"""
SELECT domain, kind, asset_id, asset_ref, threat_score,
       (count(*) OVER (PARTITION BY kind, asset_id) - 1)::INT AS other_domains,
       row_number() OVER (
           PARTITION BY domain ORDER BY threat_score DESC NULLS LAST, kind, asset_id
       )::INT AS evidence_rank
FROM ({LISTINGS}) WHERE is_suspicious"""

TRAFFIC_ONLY_WATCHLIST = f"""
SELECT domain, last_hour_views, avg_hourly_views_30d, count(asset_id) AS assets,
       count(asset_id) FILTER (asset_ref IS NULL) AS unassessed_assets,
       count(*) FILTER (is_suspicious) AS flagged_elsewhere
FROM ({ANOMALIES}) ANTI JOIN ({SUSPECT_DOMAINS}) USING (domain)
LEFT JOIN (SELECT DISTINCT domain, kind, asset_id FROM ({SIGHTINGS})) USING (domain)
LEFT JOIN ({ASSETS}) USING (kind, asset_id)
WHERE is_anomaly GROUP BY 1, 2, 3"""

EXPOSED_USERS = f"""
SELECT user_id, count(*) AS views, count(DISTINCT domain) AS blocked_domains,
       arg_max(severity, list_position({_SEVERITY_LEVELS}, severity)) AS worst_severity,
       min(view_ts) AS first_view_ts, max(view_ts) AS last_view_ts
FROM ({VIEWS}) JOIN ({DOMAIN_BLOCKLIST}) USING (domain)
WHERE user_id IS NOT NULL GROUP BY user_id"""

CAMPAIGN_CLUSTERS = f"""
WITH RECURSIVE listing AS (SELECT * FROM ({LISTINGS}) WHERE is_suspicious), link AS (
    SELECT DISTINCT one.domain, other.domain AS neighbour
    FROM listing one JOIN listing other USING (kind, asset_id)
), reach AS (
    SELECT * FROM link
    UNION
    SELECT reach.domain, link.neighbour FROM reach JOIN link ON link.domain = reach.neighbour
), membership AS (SELECT domain, min(neighbour) AS campaign FROM reach GROUP BY domain)
SELECT * FROM membership JOIN (
    SELECT campaign, count(DISTINCT domain) AS campaign_domains,
           count(DISTINCT (kind, asset_id)) AS campaign_assets,
           max(threat_score) AS campaign_max_threat
    FROM membership JOIN listing USING (domain) GROUP BY campaign
) USING (campaign)"""

_RISK_STEPS = ", ".join(f"""
step{step + 1} AS MATERIALIZED (
    SELECT domain, is_suspect, 0.15 * is_suspect::INT + 0.85 * avg(asset_risk) AS risk
    FROM (
        SELECT *, avg(risk) OVER (PARTITION BY kind, asset_id) AS asset_risk
        FROM listing JOIN step{step} USING (domain)
    ) GROUP BY domain, is_suspect
)""" for step in range(10))

DOMAIN_RISK_PROPAGATION = f"""
WITH listing AS MATERIALIZED ({LISTINGS}), step0 AS (
    SELECT domain, count(*) FILTER (is_suspicious) > 0 AS is_suspect, is_suspect::DOUBLE AS risk
    FROM listing GROUP BY domain
), {_RISK_STEPS}
SELECT * FROM step10"""
