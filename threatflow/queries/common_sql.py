"""Building blocks of the DuckDB statements that the queries are checked against.

The statements say what a result is in the plainest way, with no regard for scale. All their times
are plain UTC timestamps.
"""

from threatflow.functions.domains import URL_STRIP_PATTERN, DOMAIN_TOKEN_PATTERN

T = "TIMESTAMP '2024-01-30 12:10:00'"
TODAY = "TIMESTAMP '2024-01-30 00:00:00'"
WEEK_START = "TIMESTAMP '2024-01-23 00:00:00'"


def select_in_utc(table: str, *times: str) -> str:
    converted = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in times
    )
    return f"SELECT * REPLACE ({converted}) FROM {table}"


def cleaned(address: str) -> str:
    return f"lower(regexp_replace({address}, '{URL_STRIP_PATTERN}', '', 'g'))"


def tokens(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '{DOMAIN_TOKEN_PATTERN}')"


def sorted_set(value: str) -> str:
    return f"list_sort(list(DISTINCT {value}) FILTER ({value} IS NOT NULL))"


def series(first: str, last: str, step: str) -> str:
    return f"SELECT unnest(generate_series({first}, {last}, INTERVAL {step})) AS ts"


RAW_VIEWS = select_in_utc("raw_domains_views", "view_ts", "ingest_ts")
SMS = select_in_utc("raw_sms", "received_ts")
VERDICTS = select_in_utc("asset_verdicts", "assessed_ts")
FETCHES = select_in_utc("asset_fetches", "fetched_ts")
CYCLE_RUNS = select_in_utc("cycle_runs", "slot_ts", "finished_ts")

VIEWS = f"""
SELECT * REPLACE ({cleaned("domain")} AS domain),
       time_bucket(INTERVAL 5 MINUTE, view_ts) AS bucket_ts
FROM ({RAW_VIEWS})"""

ASSETS = f"""
SELECT 'image' AS kind, image_id AS asset_id, image_url AS asset_ref, NULL::BOOLEAN AS is_inline,
       threat_score, is_suspicious, domains, first_seen_ts, assessed_ts
FROM ({select_in_utc("dim_images", "first_seen_ts", "assessed_ts")})
UNION ALL
SELECT 'script', script_id, script_ref, is_inline,
       threat_score, is_suspicious, domains, first_seen_ts, assessed_ts
FROM ({select_in_utc("dim_scripts", "first_seen_ts", "assessed_ts")})"""

LISTINGS = f"SELECT * EXCLUDE (domains), unnest(list_distinct(domains)) AS domain FROM ({ASSETS})"

SUSPECT_DOMAINS = f"""
SELECT domain, max(threat_score) AS max_threat FROM ({LISTINGS}) WHERE is_suspicious GROUP BY ALL"""

FINDINGS = """
SELECT kind, asset_id, bool_or(is_malicious) AS is_malicious
FROM asset_labels WHERE is_malicious IS NOT NULL GROUP BY ALL"""


def buckets_sql(views: str) -> str:
    return f"""
SELECT domain, bucket_ts, bucket_ts::DATE AS view_date, count(*) AS views,
       count(DISTINCT user_id) AS unique_users
FROM ({views}) WHERE view_ts IS NOT NULL GROUP BY domain, bucket_ts"""


BUCKETS = buckets_sql(VIEWS)

WINDOWS = f"""
WITH bucket AS ({BUCKETS})
SELECT own.domain, own.bucket_ts, own.views, sum(other.views)::BIGINT AS window_views
FROM (SELECT *, bucket_ts - unnest(range(12)) * INTERVAL 5 MINUTE AS covered_ts FROM bucket) own
JOIN bucket other ON other.domain IS NOT DISTINCT FROM own.domain AND other.bucket_ts = covered_ts
GROUP BY ALL"""

PROFILE = f"""
SELECT bucket_ts::DATE AS view_date, domain, minute(bucket_ts)::INT AS minute_offset,
       sum(window_views)::BIGINT AS sum_views, count(*) AS cnt_windows
FROM ({WINDOWS}) GROUP BY ALL"""


def last_hour_views_sql(first: str, counts: str = "true") -> str:
    return f"""
SELECT ts AS run_ts, domain, count(*) AS last_hour_views
FROM ({series(first, T, "5 MINUTE")})
JOIN ({VIEWS}) ON view_ts >= ts - INTERVAL 1 HOUR AND view_ts < ts
WHERE {counts} GROUP BY ALL"""


def anomalies_sql(first: str, counts: str = "true", profile: str = PROFILE) -> str:
    return f"""
SELECT run_ts, run_ts::DATE AS run_date, run.domain, last_hour_views,
       sum(sum_views) / sum(cnt_windows) AS avg_hourly_views_30d,
       last_hour_views >= 100 AND last_hour_views >= 3 * avg_hourly_views_30d AS is_anomaly,
       sum(sum_views)::BIGINT AS total_views_30d, last_hour_views / sum(sum_views) AS pct_of_30d
FROM ({last_hour_views_sql(first, counts)}) run
JOIN ({profile}) past ON past.domain = run.domain AND minute_offset = minute(run_ts)
                     AND view_date BETWEEN run_ts::DATE - 30 AND run_ts::DATE - 1
GROUP BY run_ts, run.domain, last_hour_views"""


ANOMALIES = anomalies_sql(T)

# Enough of HTML for well-formed pages whose only entity is "&amp;".
_TAG_TAIL_PATTERN = """(?:[^>"'']|"[^"]*"|''[^'']*'')*>"""
_RAW_TEXT_PATTERN = "|".join(
    rf"<{name}\b.*?(?:</{name}|$)"
    for name in ("style", "title", "textarea", "iframe", "xmp", "noembed", "noframes")
)
_MARKUP_PATTERN = (
    rf"(?is)<!--.*?(?:-->|$)|{_RAW_TEXT_PATTERN}|<plaintext\b.*"
    rf"|<script\b{_TAG_TAIL_PATTERN}.*?(?:</script|$)|<[a-z]{_TAG_TAIL_PATTERN}"
)
_SRC_ATTRIBUTE_PATTERN = (
    r"""(?i)^(?:[^>"'']|"[^"]*"|''[^'']*'')*?\ssrc\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)"""
)
_SCRIPT_BODY_PATTERN = rf"(?is)^<script{_TAG_TAIL_PATTERN}(.*?)(?:</script)?$"
_WHITESPACE_CHARS = "chr(9) || chr(10) || chr(12) || chr(13) || ' '"

TAGS = rf"""
WITH tag AS (
    SELECT domain, view_ts, user_id, ingest_ts,
           unnest(regexp_extract_all(html, '{_MARKUP_PATTERN}')) AS markup
    FROM (SELECT * REPLACE (regexp_replace(html, '\r\n?', chr(10), 'g') AS html) FROM ({VIEWS}))
), part AS (
    SELECT *, if(markup ILIKE '<img%', 'image', 'script') AS kind,
           trim(replace(trim(regexp_extract(markup, '{_SRC_ATTRIBUTE_PATTERN}', 1), '"'''), '&amp;', '&'),
                {_WHITESPACE_CHARS}) AS src,
           trim(regexp_extract(markup, '{_SCRIPT_BODY_PATTERN}', 1), {_WHITESPACE_CHARS}) AS body
    FROM tag WHERE regexp_matches(markup, '(?i)^<(img|script)[\s/>]')
)
SELECT kind, if(src != '', src, body) AS asset_ref,
       CASE WHEN kind = 'script' THEN if(src != '', 'external', 'inline') END AS script_type,
       domain, view_ts, user_id, ingest_ts
FROM part WHERE src != '' OR body != ''"""

FULL_URL = """
CASE WHEN script_type = 'inline' OR regexp_matches(asset_ref, '^[A-Za-z][A-Za-z0-9+.-]*:')
     THEN asset_ref
     WHEN asset_ref LIKE '//%' THEN 'https:' || asset_ref
     ELSE 'https://' || nullif(domain, '') || '/' || regexp_replace(asset_ref, '^/', '') END"""

SIGHTINGS = f"""
SELECT sha256(asset_ref) AS asset_id, *
FROM (SELECT * REPLACE ({FULL_URL} AS asset_ref) FROM ({TAGS})) WHERE asset_ref IS NOT NULL"""

CATALOGUE = f"""
SELECT kind, asset_id, asset_ref, bool_or(script_type = 'inline') AS is_inline,
       coalesce({sorted_set("domain")}, []) AS domains, min(view_ts) AS first_seen_ts,
       count(*) AS sightings
FROM ({SIGHTINGS}) GROUP BY kind, asset_id, asset_ref"""

QUEUE = f"""
SELECT kind, asset_id, asset_ref,
       CASE WHEN kind = 'script' THEN if(is_inline, 'inline', 'external') END AS script_type,
       domains, first_seen_ts
FROM ({CATALOGUE}) ANTI JOIN ({ASSETS}) USING (kind, asset_id)"""


def keyword_verdicts_sql(assets: str) -> str:
    return f"""
SELECT kind, asset_id, score AS threat_score, score >= 0.5 AS is_suspicious, {T} AS assessed_ts
FROM (
    SELECT *, CASE WHEN contains(asset_ref, 'grabFields') THEN 0.9375
                   WHEN contains(asset_ref, 'verify') THEN 0.75 ELSE 0.125 END::DOUBLE AS score
    FROM ({assets})
)"""


def merged_assets_sql(verdicts: str, sighted: str = CATALOGUE) -> str:
    return f"""
WITH stored AS ({ASSETS}), seen AS ({sighted}), verdict AS ({verdicts}), newer AS (
    SELECT verdict.* FROM verdict JOIN stored USING (kind, asset_id)
    WHERE stored.assessed_ts IS NULL OR verdict.assessed_ts > stored.assessed_ts
)
SELECT kind, asset_id, stored.asset_ref, stored.is_inline,
       if(newer.assessed_ts IS NULL, stored.threat_score, newer.threat_score) AS threat_score,
       if(newer.assessed_ts IS NULL, stored.is_suspicious, newer.is_suspicious) AS is_suspicious,
       list_sort(list_distinct(coalesce(stored.domains, []) || coalesce(seen.domains, [])))
           AS domains,
       least(stored.first_seen_ts, seen.first_seen_ts) AS first_seen_ts,
       coalesce(newer.assessed_ts, stored.assessed_ts) AS assessed_ts
FROM stored LEFT JOIN seen USING (kind, asset_id) LEFT JOIN newer USING (kind, asset_id)
UNION ALL
SELECT kind, asset_id, asset_ref, is_inline, threat_score, is_suspicious, domains, first_seen_ts,
       assessed_ts
FROM seen JOIN verdict USING (kind, asset_id) ANTI JOIN stored USING (kind, asset_id)"""


ASSESSED_ASSETS = merged_assets_sql(keyword_verdicts_sql(QUEUE))


def signals_sql(assets: str, anomalies: str = ANOMALIES) -> str:
    return f"""
SELECT {T} AS snapshot_ts, *,
       domain IN (SELECT domain FROM ({anomalies}) WHERE is_anomaly) AS traffic_anomaly,
       ((suspicious_image_count > 0)::INT + (suspicious_script_count > 0)::INT
           + (domain IN (SELECT domain FROM ({anomalies}) WHERE is_anomaly))::INT) AS signal_count,
       coalesce(max_image_threat, 0) + coalesce(max_script_threat, 0) AS combined_threat,
       suspicious_image_count > 0 AND suspicious_script_count > 0 AS has_both_image_and_script,
       greatest(coalesce(max_image_threat, 0), coalesce(max_script_threat, 0)) AS max_overall_threat
FROM (
    SELECT domain,
           count(*) FILTER (kind = 'image') AS suspicious_image_count,
           max(threat_score) FILTER (kind = 'image') AS max_image_threat,
           list(asset_id ORDER BY asset_id) FILTER (kind = 'image') AS image_ids,
           list(asset_ref ORDER BY asset_id) FILTER (kind = 'image') AS image_urls,
           count(*) FILTER (kind = 'script') AS suspicious_script_count,
           max(threat_score) FILTER (kind = 'script') AS max_script_threat,
           count(*) FILTER (is_inline) > 0 AS has_inline_suspect,
           list(asset_id ORDER BY asset_id) FILTER (kind = 'script') AS script_ids,
           list(asset_ref ORDER BY asset_id) FILTER (kind = 'script') AS script_refs
    FROM (SELECT *, unnest(domains) AS domain FROM ({assets}) WHERE is_suspicious)
    WHERE domain IS NOT NULL GROUP BY domain
)"""


SIGNALS = signals_sql(ASSETS)


def snapshots_sql(times: str, listings: str = LISTINGS, counts: str = "true") -> str:
    return f"""
SELECT ts AS snapshot_ts, domain, count(*) FILTER (kind = 'image') AS suspicious_image_count,
       count(*) FILTER (kind = 'script') AS suspicious_script_count,
       max(known.threat_score) AS max_threat
FROM (
    SELECT * FROM ({times}) JOIN ({VERDICTS}) ON assessed_ts <= ts
    QUALIFY row_number() OVER (
        PARTITION BY ts, kind, asset_id ORDER BY assessed_ts DESC, verdict_id DESC) = 1
) known
JOIN ({listings}) USING (kind, asset_id)
WHERE known.is_suspicious AND {counts} GROUP BY ts, domain"""
