"""DuckDB reference SQL for the streaming jobs' output tables once all input is processed."""

from threatflow.queries.common_sql import (
    QUEUE,
    SIGNALS,
    VIEWS,
    WEEK_START,
    anomalies_sql,
    buckets_sql,
    snapshots_sql,
)
from threatflow.queries.sms_sql import (
    LURE_VISIT_JOIN_CONDITION,
    LURES,
    SMS_DOMAINS,
    decision_columns_sql,
)

STREAM_VIEWS_5MIN = buckets_sql(
    f"SELECT * FROM ({VIEWS}) WHERE ingest_ts <= bucket_ts + INTERVAL 3 HOUR"
)

STREAM_TRAFFIC_ANOMALY = anomalies_sql(WEEK_START, counts="ingest_ts <= ts")

STREAM_NEW_ASSETS = QUEUE

STREAM_DOMAIN_SIGNALS = f"""
SELECT * EXCLUDE (snapshot_ts) FROM ({snapshots_sql("SELECT TIMESTAMP 'infinity' AS ts")})"""

STREAM_SMS_BLOCKING = f"""
SELECT sms_id, max(received_ts) AS received_ts, max(user_id) AS user_id, {decision_columns_sql()}
FROM ({SMS_DOMAINS}) token LEFT JOIN ({SIGNALS}) hit ON hit.domain = token.domain
GROUP BY sms_id"""

STREAM_LURE_VISITS = f"""
SELECT sms_id, lure.user_id, lure.domain, view_ts, min(received_ts) AS received_ts
FROM ({LURES}) lure JOIN ({VIEWS}) visit ON {LURE_VISIT_JOIN_CONDITION}
WHERE ingest_ts <= view_ts + INTERVAL 3 HOUR GROUP BY 1, 2, 3, 4"""
