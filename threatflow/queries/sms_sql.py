"""DuckDB reference SQL for the SMS queries."""

from threatflow.queries.common_sql import (
    LISTINGS,
    SIGNALS,
    SMS,
    SUSPECT_DOMAINS,
    VERDICTS,
    VIEWS,
    T,
    cleaned,
    series,
    sorted_set,
    tokens,
)

SMS_DOMAINS = f"""
SELECT sms_id, received_ts, user_id, generate_subscripts(found, 1)::INT AS token_no,
       unnest(found) AS domain
FROM (SELECT *, {tokens("raw_text")} AS found FROM ({SMS}))"""

_ALL_MATCHED_DOMAINS = (
    "list(hit.domain ORDER BY hit.domain) FILTER (hit.domain IS NOT NULL)"
)


def decision_columns_sql(matched_domains: str = sorted_set("hit.domain")) -> str:
    return f"""
count(hit.domain) > 0 AS should_block, {matched_domains} AS suspicious_domains,
max(max_overall_threat) AS max_threat, max(signal_count) AS max_signal_count,
CASE WHEN max_signal_count >= 3 THEN 'critical' WHEN max_threat >= 0.9 THEN 'high'
     WHEN max_threat >= 0.7 THEN 'medium' WHEN should_block THEN 'low'
     ELSE 'none' END AS severity"""


def sms_blocks_sql(signals: str) -> str:
    return f"""
SELECT {T} AS snapshot_ts, sms_id, max(received_ts) AS received_ts, max(user_id) AS user_id,
       {decision_columns_sql(_ALL_MATCHED_DOMAINS)}
FROM ({SMS_DOMAINS}) token LEFT JOIN ({signals}) hit ON hit.domain = token.domain
WHERE received_ts >= {T} - INTERVAL 1 HOUR AND received_ts < {T} GROUP BY sms_id"""


SMS_BLOCKING_JOB = sms_blocks_sql(SIGNALS)

SMS_BLOCKING_ALL_MESSAGES = rf"""
SELECT sms_id, {decision_columns_sql()}
FROM (SELECT DISTINCT sms_id FROM raw_sms) LEFT JOIN ({SMS_DOMAINS}) token USING (sms_id)
LEFT JOIN ({SIGNALS}) hit
    ON regexp_replace(hit.domain, '^www\.', '') = regexp_replace(token.domain, '^www\.', '')
GROUP BY sms_id"""

SMS_BLOCKING_REPLAY = f"""
WITH listed AS (
    SELECT domain, verdict.assessed_ts AS since, until
    FROM (
        SELECT *, lead(assessed_ts, 1, 'infinity') OVER (
            PARTITION BY kind, asset_id ORDER BY assessed_ts, verdict_id) AS until
        FROM ({VERDICTS})
    ) verdict JOIN ({LISTINGS}) USING (kind, asset_id) WHERE verdict.is_suspicious
), judged AS (
    SELECT sms_id, ts,
           EXISTS (FROM listed WHERE listed.domain = token.domain AND since <= ts AND ts < until)
               AS is_blocked,
           domain IN (SELECT domain FROM listed WHERE since <= {T} AND {T} < until) AS is_listed_now
    FROM ({SMS_DOMAINS}) token
    JOIN ({series(f"(SELECT min(received_ts)::DATE::TIMESTAMP FROM ({SMS}))", T, "5 MINUTE")})
        ON received_ts >= ts - INTERVAL 1 HOUR AND received_ts < ts
)
SELECT sms_id, count(DISTINCT ts)::INT AS runs_judged,
       count(DISTINCT ts) FILTER (is_blocked)::INT AS runs_blocked,
       min(ts) AS first_judged_ts, min(ts) FILTER (is_blocked) AS first_blocked_ts,
       bool_or(is_listed_now) AND NOT bool_or(is_blocked) AS missed
FROM judged GROUP BY sms_id"""

RESOLVE_SHORT_LINKS = f"""
WITH RECURSIVE redirect AS (
    SELECT short_link, target_url FROM short_links
    QUALIFY row_number() OVER (
        PARTITION BY short_link ORDER BY checked_ts DESC, target_url DESC NULLS LAST) = 1
), walk AS (
    SELECT short_link, target_url AS url, [short_link] AS path, false AS has_looped FROM redirect
    UNION ALL
    SELECT walk.short_link, target_url, list_append(path, redirect.short_link),
           list_contains(path, redirect.short_link)
    FROM walk JOIN redirect ON redirect.short_link = regexp_replace(url, '^https?://', '')
    WHERE NOT has_looped
)
SELECT short_link,
       CASE WHEN has_looped THEN 'loop' WHEN url IS NULL THEN 'dead' ELSE 'resolved' END AS outcome,
       if(outcome = 'resolved', len(path), NULL)::INT AS hops,
       if(outcome = 'resolved', url, NULL) AS final_url, {cleaned("final_url")} AS final_domain
FROM walk QUALIFY len(path) = max(len(path)) OVER (PARTITION BY short_link)"""

SMS_BLOCKING_SHORT_LINKS = f"""
SELECT sms_id, count(*)::INT AS links,
       count(*) FILTER (outcome != 'resolved')::INT AS unresolved_links,
       {sorted_set("domain")} AS suspicious_domains, count(domain) > 0 AS should_block
FROM (
    SELECT DISTINCT sms_id,
           lower(split_part(link, '/', 1)) || '/' || split_part(link, '/', 2) AS short_link
    FROM (
        SELECT sms_id, unnest(regexp_extract_all(raw_text, '[A-Za-z0-9.-]+/[A-Za-z0-9]+')) AS link
        FROM raw_sms
    )
)
JOIN ({RESOLVE_SHORT_LINKS}) USING (short_link)
LEFT JOIN ({SUSPECT_DOMAINS}) ON domain = final_domain
GROUP BY sms_id"""

SMS_DOMAIN_COVERAGE = f"""
SELECT domain, count(DISTINCT sms_id) AS messages, count(DISTINCT user_id) AS recipients,
       min(received_ts) AS first_received_ts, max(received_ts) AS last_received_ts,
       CASE WHEN domain IN (SELECT domain FROM ({SUSPECT_DOMAINS})) THEN 'suspect'
            WHEN domain IN (SELECT domain FROM ({LISTINGS})) THEN 'assessed'
            ELSE 'unknown' END AS coverage
FROM ({SMS_DOMAINS}) GROUP BY domain"""

LURES = f"""
SELECT * FROM ({SMS_DOMAINS}) SEMI JOIN ({SUSPECT_DOMAINS}) USING (domain)
WHERE user_id IS NOT NULL AND received_ts IS NOT NULL"""

LURE_VISIT_JOIN_CONDITION = """
visit.user_id = lure.user_id AND visit.domain = lure.domain
AND view_ts >= received_ts AND view_ts < received_ts + INTERVAL 1 HOUR"""

SMS_LURE_FUNNEL = f"""
SELECT lure.domain, count(DISTINCT sms_id) AS messages, count(DISTINCT lure.user_id) AS recipients,
       count(DISTINCT sms_id) FILTER (view_ts IS NOT NULL) AS followed_messages,
       count(DISTINCT visit.user_id) AS visitors, visitors / recipients AS visit_rate
FROM ({LURES}) lure LEFT JOIN ({VIEWS}) visit ON {LURE_VISIT_JOIN_CONDITION} GROUP BY lure.domain"""
