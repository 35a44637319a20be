"""DuckDB reference SQL for the asset queries."""

from threatflow.queries.common_sql import (
    ASSESSED_ASSETS,
    ASSETS,
    CATALOGUE,
    FETCHES,
    FULL_URL,
    LISTINGS,
    QUEUE,
    SIGHTINGS,
    SUSPECT_DOMAINS,
    TAGS,
    VERDICTS,
    VIEWS,
    T,
    merged_assets_sql,
    select_in_utc,
    keyword_verdicts_sql,
)

EXTRACT_ASSETS = f"SELECT * EXCLUDE (user_id, ingest_ts) FROM ({TAGS})"

RESOLVE_ASSET_URLS = f"""
SELECT DISTINCT domain, kind, asset_ref AS src, {FULL_URL} AS url
FROM ({TAGS}) WHERE script_type IS DISTINCT FROM 'inline' AND url IS NOT NULL"""

ASSET_IDS = f"""
SELECT kind, asset_id, domain, min(view_ts) AS first_seen_ts, count(*) AS sightings
FROM ({SIGHTINGS}) WHERE domain IS NOT NULL GROUP BY ALL"""

ASSET_EXTRACTION_JOB = f"SELECT * EXCLUDE (user_id, ingest_ts) FROM ({SIGHTINGS})"

DEDUPE_ASSETS = CATALOGUE

STAGE_IMAGES_JOB = f"""
SELECT asset_id, asset_ref AS image_url, domains, first_seen_ts
FROM ({QUEUE}) WHERE kind = 'image'"""

STAGE_SCRIPTS_JOB = f"""
SELECT asset_id, asset_ref AS script_ref, script_type, domains, first_seen_ts
FROM ({QUEUE}) WHERE kind = 'script'"""

ASSESS_ASSETS = keyword_verdicts_sql(QUEUE)

ASSET_ASSESSMENT_JOB = ASSESSED_ASSETS

MERGE_VERDICTS = merged_assets_sql(f"""
SELECT * FROM ({VERDICTS}) WHERE assessed_ts <= {T}
QUALIFY row_number() OVER (
    PARTITION BY kind, asset_id ORDER BY assessed_ts DESC, verdict_id DESC) = 1""")

REASSESSMENT_QUEUE = f"""
SELECT kind, asset_id, asset_ref, is_suspicious, assessed_ts,
       ((epoch_us({T}) - epoch_us(assessed_ts)) // 86400000000)::INT AS age_days,
       coalesce(list_unique(domains), 0)::INT AS domain_count
FROM ({ASSETS}) WHERE assessed_ts IS NULL OR assessed_ts < {T} - INTERVAL 30 DAY"""

ASSET_REASSESSMENT_JOB = merged_assets_sql(
    keyword_verdicts_sql(REASSESSMENT_QUEUE),
    sighted=f"SELECT * FROM ({CATALOGUE}) WHERE false",
)

LOOKALIKE_DOMAINS = f"""
WITH viewed AS (
    SELECT domain, translate(domain, '01345', 'oleas') AS folded, count(*) AS views
    FROM ({VIEWS}) GROUP BY ALL
)
SELECT domain, brand,
       CASE WHEN contains(domain, lower(brand)) THEN 'name'
            WHEN contains(folded, lower(brand)) THEN 'digits'
            WHEN list_contains(
                [levenshtein(piece, lower(brand)) FOR piece IN string_split_regex(folded, '[.-]')],
                1) THEN 'typo' END AS match_type,
       views
FROM viewed JOIN protected_brands
    ON domain != lower(official_domain) AND NOT ends_with(domain, '.' || lower(official_domain))
WHERE match_type IS NOT NULL"""

PRIORITIZE_QUEUE = f"""
SELECT *, row_number() OVER (
    ORDER BY on_lookalike DESC, first_seen_ts NULLS LAST, kind, asset_id) AS queue_rank
FROM (
    SELECT kind, asset_id, first_seen_ts,
           list_has_any(domains, (SELECT coalesce(list(domain), []) FROM ({LOOKALIKE_DOMAINS})))
               AS on_lookalike
    FROM ({QUEUE})
)"""

# Assets that fail in the first run are requeued with the unprocessed ones in rank order.
# Each run processes up to a third of the initial queue.
PRIORITY_ASSESSMENT_JOB = f"""
WITH ranked AS (
    SELECT *, (count(*) OVER () + 2) // 3 AS capacity FROM ({PRIORITIZE_QUEUE})
), tried AS (
    SELECT *, queue_rank <= capacity AND asset_id LIKE 'f%' AS fails,
           queue_rank > capacity OR fails AS waits
    FROM ranked
), planned AS (
    SELECT *, (row_number() OVER (PARTITION BY waits ORDER BY queue_rank) - 1) // capacity
              + waits::INT AS run
    FROM tried
)
SELECT kind, asset_id, on_lookalike, queue_rank, threat_score, is_suspicious,
       {T} + run * INTERVAL 5 MINUTE AS assessed_ts, 1 + fails::INT AS attempts
FROM planned JOIN ({ASSESS_ASSETS}) USING (kind, asset_id)"""

_SUCCESSFUL_FETCHES = f"""
SELECT fetch_id, url, fetched_ts, sha256(payload) AS content_id, octet_length(payload) AS bytes
FROM ({FETCHES}) WHERE http_status = 200 AND payload IS NOT NULL"""
_IS_LATEST_FETCH = (
    "row_number() OVER (PARTITION BY url ORDER BY fetched_ts DESC, fetch_id DESC) = 1"
)
_CONTENT_AT_T = f"SELECT * FROM ({_SUCCESSFUL_FETCHES}) WHERE fetched_ts <= {T} QUALIFY {_IS_LATEST_FETCH}"

CONTENT_ASSET_IDS = f"""
SELECT *, count(*) OVER (PARTITION BY kind, content_id) AS copies
FROM (
    SELECT kind, asset_id, coalesce(content_id, asset_id) AS content_id, fetched_ts
    FROM ({CATALOGUE}) LEFT JOIN ({_CONTENT_AT_T}) ON url = if(is_inline, NULL, asset_ref)
)"""

CONTENT_SWAPS = f"""
SELECT *, EXISTS (FROM ({ASSETS}) WHERE asset_ref = url AND assessed_ts < fetched_ts)
              AS verdict_outdated
FROM (
    SELECT fetch_id, url, fetched_ts,
           lag(content_id) OVER (PARTITION BY url ORDER BY fetched_ts, fetch_id) AS old_content_id,
           content_id AS new_content_id
    FROM ({_SUCCESSFUL_FETCHES})
)
WHERE old_content_id != new_content_id"""

CONTENT_SWAP_REASSESSMENT_JOB = f"""
WITH due AS (
    SELECT kind, asset_id, content_id, regexp_replace(hex(payload), '(..)', '\\1 ', 'g') AS bytes
    FROM ({ASSETS}) asset JOIN ({_CONTENT_AT_T}) served ON served.url = asset_ref
    JOIN asset_fetches USING (fetch_id)
    WHERE is_inline IS NOT true AND EXISTS (
        FROM ({CONTENT_SWAPS}) swap
        WHERE swap.url = served.url AND swap.fetched_ts <= {T}
          AND swap.fetched_ts > coalesce(asset.assessed_ts, '-infinity'))
), scored AS (
    SELECT *, CASE WHEN contains(bytes, '{b"grabFields".hex(" ").upper()}') THEN 0.9375
                   WHEN contains(bytes, '{b"verify".hex(" ").upper()}') THEN 0.75
                   ELSE 0.125 END::DOUBLE AS score
    FROM due
)
SELECT kind, asset_id, coalesce(score, asset.threat_score) AS threat_score,
       coalesce(score >= 0.5, asset.is_suspicious) AS is_suspicious,
       if(score IS NULL, asset.assessed_ts, {T}) AS assessed_ts,
       asset.is_suspicious AS was_suspicious, content_id
FROM ({ASSETS}) asset LEFT JOIN scored USING (kind, asset_id)"""

SUSPICIOUS_CONTENT_COPIES = f"""
WITH served AS (SELECT * FROM ({_SUCCESSFUL_FETCHES}) QUALIFY {_IS_LATEST_FETCH} AND bytes > 0),
     flagged AS (SELECT * FROM served JOIN ({ASSETS}) ON asset_ref = url WHERE is_suspicious)
SELECT served.url, content_id, count(DISTINCT flagged.url) AS flagged_copies,
       max(threat_score) AS max_threat
FROM served JOIN flagged USING (content_id)
WHERE served.url NOT IN (SELECT url FROM flagged) GROUP BY ALL"""

IMAGES_JUDGED_BY_COPIES = f"""
WITH served AS (SELECT sha256(url) AS asset_id, content_id FROM ({_CONTENT_AT_T}) WHERE bytes > 0),
finding AS (
    SELECT asset_id, bool_or(is_malicious) AS is_against, 6 AS votes
    FROM ({select_in_utc("asset_labels", "labeled_ts")})
    WHERE kind = 'image' AND is_malicious IS NOT NULL AND labeled_ts <= {T} GROUP BY asset_id
), vote AS (
    SELECT * FROM finding
    UNION ALL
    SELECT image_id, is_suspicious, 2 FROM dim_images
    WHERE is_suspicious IS NOT NULL AND image_id NOT IN (SELECT asset_id FROM finding)
), reputation AS (
    SELECT content_id, sum(if(is_against, votes, 0)) / (sum(votes) + 1) AS threat_score,
           count(*) AS known_copies, count(*) FILTER (is_against) AS malicious_copies
    FROM vote JOIN served USING (asset_id) GROUP BY content_id
)
SELECT asset_id AS image_id, asset_ref AS image_url, threat_score,
       threat_score >= 0.5 AS is_suspicious, domains, first_seen_ts, {T} AS assessed_ts,
       content_id, known_copies, malicious_copies
FROM ({QUEUE}) JOIN served USING (asset_id) JOIN reputation USING (content_id)
WHERE kind = 'image'"""

_IS_VALID_IMAGE = """
width > 0 AND height > 0 AND channels IN (1, 3)
AND octet_length(pixels) = width::HUGEINT * height * channels"""


def _cell_brightness_sql(images: str, key_columns: str) -> str:
    return f"""
SELECT {key_columns}, 8 * (place // channels % width) // width AS x,
       8 * (place // channels // width) // height AS y, avg(('0x' || byte)::INT) AS brightness
FROM (
    SELECT {key_columns}, width, height, channels, unnest(regexp_extract_all(hex(pixels), '..')) AS byte,
           unnest(range(octet_length(pixels))) AS place
    FROM ({images})
) GROUP BY ALL"""


_LATEST_IMAGE_PIXELS = f"""
SELECT * FROM ({select_in_utc("image_pixels", "fetched_ts")}) WHERE fetched_ts <= {T} AND {_IS_VALID_IMAGE}
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_ts DESC, picture_id DESC) = 1"""

FAKE_LOGO_DOMAINS = f"""
WITH copied AS (
    SELECT url, brand, corr(shown.brightness, logo.brightness) AS likeness
    FROM ({_cell_brightness_sql(_LATEST_IMAGE_PIXELS, "url")}) shown
    JOIN ({_cell_brightness_sql(f"FROM brand_logos WHERE {_IS_VALID_IMAGE}", "logo_id, brand")}) logo USING (x, y)
    GROUP BY url, logo_id, brand HAVING count(*) = 64 AND isfinite(likeness) AND likeness >= 0.9
)
SELECT domain, brand, count(DISTINCT url) AS images, max(likeness) AS similarity,
       domain IN (SELECT domain FROM ({SUSPECT_DOMAINS})) AS is_suspect
FROM ({SIGHTINGS}) JOIN copied ON url = asset_ref JOIN protected_brands USING (brand)
WHERE kind = 'image' AND NOT ends_with('.' || domain, '.' || official_domain)
GROUP BY domain, brand"""

KNOWN_ASSET_NEW_DOMAINS = f"""
SELECT kind, asset_id, domain, threat_score, placed.first_seen_ts, sightings,
       domain IN (SELECT domain FROM ({SUSPECT_DOMAINS})) AS already_suspect
FROM ({ASSET_IDS}) placed JOIN ({ASSETS}) USING (kind, asset_id)
ANTI JOIN ({LISTINGS}) USING (kind, asset_id, domain)
WHERE is_suspicious"""

ASSESSMENT_LOAD_DAILY = f"""
SELECT day AS view_date, asset_type, count(*) AS sightings, count(DISTINCT asset_id) AS assets,
       count(DISTINCT asset_id) FILTER (day = first_day) AS new_assets,
       count(DISTINCT asset_id) FILTER (day = first_day AND known.asset_ref IS NULL)
           AS unassessed_new_assets
FROM (
    SELECT kind, asset_id, coalesce(script_type, 'image') AS asset_type, view_ts::DATE AS day,
           min(view_ts::DATE) OVER (PARTITION BY script_type, asset_id) AS first_day
    FROM ({SIGHTINGS}) WHERE view_ts IS NOT NULL
)
LEFT JOIN ({ASSETS}) known USING (kind, asset_id) GROUP BY 1, 2"""

THIRD_PARTY_HOSTS = f"""
SELECT host, count(*) AS sightings, count(DISTINCT domain) AS embedding_domains,
       count(DISTINCT (kind, asset_id)) AS assets,
       count(DISTINCT (kind, asset_id)) FILTER (is_suspicious) AS suspicious_assets,
       count(DISTINCT (kind, asset_id)) FILTER (known.asset_ref IS NULL) AS unassessed_assets
FROM (
    SELECT *, regexp_extract(lower(asset_ref), '^https?://([^/?#:]+)', 1) AS host
    FROM ({SIGHTINGS}) WHERE script_type IS DISTINCT FROM 'inline'
)
LEFT JOIN ({ASSETS}) known USING (kind, asset_id)
WHERE host != '' AND host != domain GROUP BY host"""

DETECTION_LAG = f"""
SELECT kind, asset_id, min(view_ts) AS first_seen_ts, first_flagged_ts,
       greatest(epoch_us(first_flagged_ts) - epoch_us(min(view_ts)), 0) // 1000000 AS lag_seconds,
       count(*) FILTER (view_ts < first_flagged_ts) AS early_sightings,
       count(DISTINCT domain) FILTER (view_ts < first_flagged_ts) AS early_domains,
       count(DISTINCT user_id) FILTER (view_ts < first_flagged_ts) AS early_users
FROM ({SIGHTINGS})
JOIN (
    SELECT kind, asset_id, min(assessed_ts) AS first_flagged_ts
    FROM ({VERDICTS}) WHERE is_suspicious GROUP BY ALL
) USING (kind, asset_id)
WHERE view_ts IS NOT NULL GROUP BY kind, asset_id, first_flagged_ts"""
