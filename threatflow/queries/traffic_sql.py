"""DuckDB reference SQL for the traffic queries."""

from threatflow.queries.common_sql import (
    ANOMALIES,
    BUCKETS,
    CYCLE_RUNS,
    PROFILE,
    RAW_VIEWS,
    SUSPECT_DOMAINS,
    TODAY,
    VIEWS,
    WEEK_START,
    WINDOWS,
    T,
    anomalies_sql,
    buckets_sql,
    cleaned,
    last_hour_views_sql,
    series,
)

_STRICT_DOMAIN = r"""
nullif(rtrim(regexp_replace(regexp_replace(regexp_replace(lower(trim(domain, ' ')),
    '^https?://', ''), '(?s)[/?#:].*', ''), '^www\.', ''), '.'), '')"""

NORMALIZE_DOMAIN = f"""
SELECT raw_domain, standard AS domain, strict_domain,
       standard IS DISTINCT FROM strict_domain AS differs, count(*) AS views
FROM (
    SELECT domain AS raw_domain, {cleaned("domain")} AS standard, {_STRICT_DOMAIN} AS strict_domain
    FROM raw_domains_views
) GROUP BY ALL"""

CLEAN_VIEWS_LOAD = rf"""
SELECT view_date,
       CASE WHEN view_ts IS NULL THEN 'no_time'
            WHEN coalesce(domain, '') = '' THEN 'no_domain'
            WHEN NOT regexp_full_match(domain, '[a-z0-9-]+(\.[a-z0-9-]+)+') THEN 'bad_domain'
            ELSE 'loaded' END AS outcome,
       count(*) AS row_count, count(*) FILTER (html != '') AS with_html
FROM ({VIEWS}) GROUP BY ALL"""

VIEWS_5MIN = BUCKETS

# Each bucket contains only the views ingested as of the last run whose window covered it.
VIEWS_5MIN_JOB = buckets_sql(f"""
SELECT * FROM ({VIEWS})
WHERE bucket_ts >= {T} - INTERVAL 35 DAY AND bucket_ts < {T} AND CASE
    WHEN bucket_ts >= {T} - INTERVAL 180 MINUTE THEN ingest_ts <= {T} AND view_date >= {TODAY}
    WHEN bucket_ts >= {T} - INTERVAL 210 MINUTE
        THEN ingest_ts <= {T} - INTERVAL 30 MINUTE AND view_date >= {TODAY}
    ELSE ingest_ts <= {T} - INTERVAL 1 HOUR END""")

ROLLING_HOUR_VIEWS = WINDOWS

HOURLY_OFFSET_PROFILE = PROFILE

HOURLY_OFFSET_PROFILE_DENSE = f"""
WITH bucket AS ({BUCKETS}), total AS (
    SELECT domain, window_ts::DATE AS view_date, minute(window_ts) AS minute_offset,
           sum(views) AS sum_views
    FROM (SELECT *, bucket_ts + unnest(range(12)) * INTERVAL 5 MINUTE AS window_ts FROM bucket)
    GROUP BY 1, 2, 3
)
SELECT view_date, domain, minute_offset::INT AS minute_offset,
       coalesce(sum_views, 0)::BIGINT AS sum_views, 24::BIGINT AS cnt_windows
FROM (
    SELECT active.*, sum_views
    FROM (SELECT DISTINCT view_date, domain, unnest(range(0, 60, 5)) AS minute_offset FROM bucket)
        active
    LEFT JOIN total ON total.domain IS NOT DISTINCT FROM active.domain
        AND total.view_date = active.view_date AND total.minute_offset = active.minute_offset
)"""

DAILY_PROFILE_JOB = f"""
SELECT * FROM ({PROFILE}) WHERE view_date >= {TODAY} - INTERVAL 12 MONTH AND view_date < {TODAY}"""

PROFILE_LATE_REPAIR = f"""
WITH counted AS (
    SELECT *, ingest_ts <= window_ts::DATE + INTERVAL 1 DAY AS was_known
    FROM (SELECT *, bucket_ts + unnest(range(12)) * INTERVAL 5 MINUTE AS window_ts FROM ({VIEWS}))
), hour_window AS (
    SELECT domain, window_ts, count(*) AS views, count(*) FILTER (was_known) AS old_views,
           bool_or(was_known AND window_ts = bucket_ts) AS existed
    FROM counted GROUP BY ALL HAVING bool_or(window_ts = bucket_ts)
)
SELECT window_ts::DATE AS view_date, domain, minute(window_ts)::INT AS minute_offset,
       sum(if(existed, old_views, 0))::BIGINT AS old_sum_views,
       count(*) FILTER (existed) AS old_cnt_windows,
       sum(views)::BIGINT AS sum_views, count(*) AS cnt_windows
FROM hour_window GROUP BY 1, 2, 3
HAVING old_sum_views != sum_views OR old_cnt_windows != cnt_windows"""

LAST_HOUR_VIEWS = last_hour_views_sql(WEEK_START)

BASELINE_30D = f"""
WITH norm AS (
    SELECT domain, minute_offset AS run_minute, sum(sum_views)::BIGINT AS total,
           sum(sum_views) / sum(cnt_windows) AS mean
    FROM ({PROFILE})
    WHERE domain IS NOT NULL AND view_date >= {TODAY} - INTERVAL 30 DAY AND view_date < {TODAY}
    GROUP BY ALL
)
SELECT domain, run_minute, norm.total AS total_views_30d, norm.mean AS avg_hourly_views_30d,
       aligned.total AS aligned_total_views_30d, aligned.mean AS aligned_avg_hourly_views_30d
FROM norm FULL JOIN (SELECT * REPLACE ((run_minute + 5) % 60 AS run_minute) FROM norm) aligned
    USING (domain, run_minute)"""

TRAFFIC_ANOMALY = TRAFFIC_ANOMALY_JOB = ANOMALIES

TRAFFIC_BACKFILL = anomalies_sql(WEEK_START)

TRAFFIC_CATCH_UP = f"""
WITH attempt AS ({CYCLE_RUNS})
SELECT *, (SELECT count(*) FROM attempt WHERE slot_ts = run_ts) AS earlier_attempts
FROM ({anomalies_sql(f"{TODAY} - INTERVAL 8 DAY")})
WHERE run_ts NOT IN (SELECT slot_ts FROM attempt WHERE status = 'success')"""

TRAFFIC_ANOMALY_CORRECTED = f"""
WITH seen AS (SELECT {_STRICT_DOMAIN} AS domain, view_ts FROM ({RAW_VIEWS})), active AS (
    SELECT DISTINCT domain, view_ts::DATE AS day FROM seen
    WHERE view_ts >= {TODAY} - INTERVAL 30 DAY AND view_ts < {TODAY}
), norm AS (
    SELECT active.domain, count(DISTINCT day) AS days,
           count(view_ts) / (24 * count(DISTINCT day)) AS mean
    FROM active LEFT JOIN seen ON seen.domain = active.domain
        AND (view_ts + INTERVAL 50 MINUTE)::DATE = day
    GROUP BY active.domain
)
SELECT domain, count(*) AS last_hour_views, coalesce(days, 0)::INT AS active_days,
       mean AS avg_hourly_views_30d,
       count(*) >= 100 AND (mean IS NULL OR count(*) >= 3 * mean) AS is_anomaly
FROM seen LEFT JOIN norm USING (domain)
WHERE domain IS NOT NULL AND view_ts >= {T} - INTERVAL 1 HOUR AND view_ts < {T}
GROUP BY domain, days, mean"""

VISITOR_ANOMALY = f"""
WITH hour_window AS (
    SELECT domain, ts, count(DISTINCT user_id) AS visitors
    FROM ({series(f"{T} - INTERVAL 32 DAY", T, "1 HOUR")})
    JOIN ({VIEWS}) ON view_ts >= ts - INTERVAL 1 HOUR AND view_ts < ts
    WHERE domain IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
), norm AS (
    SELECT domain, avg(visitors) AS mean FROM hour_window
    WHERE ts >= {TODAY} - INTERVAL 30 DAY AND ts < {TODAY} GROUP BY ALL
)
SELECT domain, visitors AS last_hour_visitors, mean AS avg_hourly_visitors_30d,
       mean IS NOT NULL AND visitors >= 100 AND visitors >= 3 * mean AS is_anomaly
FROM hour_window LEFT JOIN norm USING (domain) WHERE ts = {T}"""

ANOMALY_EPISODES = f"""
WITH flagged AS (
    SELECT *, lag(run_ts) OVER (PARTITION BY domain ORDER BY run_ts)
                  IS DISTINCT FROM run_ts - INTERVAL 5 MINUTE AS starts
    FROM ({TRAFFIC_BACKFILL}) WHERE is_anomaly
)
SELECT domain, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts, count(*) AS slots,
       max(last_hour_views) AS peak_views,
       first(run_ts ORDER BY last_hour_views DESC, run_ts) AS peak_run_ts
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY domain ORDER BY run_ts) AS episode FROM flagged)
GROUP BY domain, episode"""

ANOMALY_THRESHOLD_SWEEP = f"""
SELECT ratio, min_views, count(run.domain) AS flagged_rows,
       count(DISTINCT run.domain) AS flagged_domains,
       count(DISTINCT suspect.domain) AS suspect_domains
FROM (SELECT *, unnest([25, 50, 100, 200]) AS min_views FROM unnest([2, 3, 5, 10]) ratios(ratio))
LEFT JOIN ({TRAFFIC_BACKFILL}) run
    ON last_hour_views >= min_views AND last_hour_views >= ratio * avg_hourly_views_30d
LEFT JOIN ({SUSPECT_DOMAINS}) suspect ON suspect.domain = run.domain
GROUP BY ALL"""

LATE_VIEW_LOSS = f"""
SELECT view_ts::DATE AS view_date, buffer_hours, count(*) AS views,
       count(*) FILTER (is_lost) AS lost_views,
       count(DISTINCT (domain, bucket_ts)) FILTER (is_lost) AS short_buckets
FROM (
    SELECT *, ingest_ts > bucket_ts + buffer_hours * INTERVAL 1 HOUR AS is_lost
    FROM (SELECT *, unnest([1, 3, 6, 24]) AS buffer_hours FROM ({VIEWS}))
)
WHERE view_ts IS NOT NULL GROUP BY 1, 2"""
