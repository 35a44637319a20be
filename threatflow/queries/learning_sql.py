"""DuckDB reference SQL for the machine learning queries that have an exact result."""

from threatflow.queries.common_sql import ASSETS, FINDINGS

_SCORED_ASSETS = f"""
SELECT kind, threat_score, is_malicious
FROM ({ASSETS}) LEFT JOIN ({FINDINGS}) USING (kind, asset_id) WHERE threat_score IS NOT NULL"""

SEVERITY_THRESHOLD_REVIEW = f"""
SELECT kind, threshold_pct,
       count(*) FILTER (is_malicious AND threat_score >= threshold_pct / 100) AS true_positives,
       count(*) FILTER (NOT is_malicious AND threat_score >= threshold_pct / 100)
           AS false_positives,
       count(*) FILTER (is_malicious AND threat_score < threshold_pct / 100) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_share,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_share
FROM (
    SELECT kind, unnest(range(10, 100, 10))::INT AS threshold_pct
    FROM unnest(['image', 'script']) kinds(kind)
)
LEFT JOIN ({_SCORED_ASSETS}) USING (kind) GROUP BY kind, threshold_pct"""

# Isotonic regression via the max-min formula: the fitted value at score s is the maximum over
# i <= s of the minimum over j >= i of the mean label in the score range [i, j].
THREAT_SCORE_CALIBRATION = f"""
WITH score AS (
    SELECT kind, threat_score, count(*) AS assets, count(is_malicious) AS labelled,
           count(*) FILTER (is_malicious) AS malicious
    FROM ({_SCORED_ASSETS}) GROUP BY kind, threat_score
), point AS (SELECT * FROM score WHERE labelled > 0), start AS (
    SELECT kind, from_score, min(mean) AS least_mean,
           from_score = min(from_score) OVER (PARTITION BY kind) AS is_lowest
    FROM (
        SELECT low.kind, low.threat_score AS from_score,
               sum(high.malicious) OVER upward / sum(high.labelled) OVER upward AS mean
        FROM point low JOIN point high
            ON high.kind = low.kind AND high.threat_score >= low.threat_score
        WINDOW upward AS (PARTITION BY low.kind, low.threat_score ORDER BY high.threat_score)
    ) GROUP BY kind, from_score
)
SELECT score.*, max(least_mean) AS probability
FROM score LEFT JOIN start ON start.kind = score.kind AND (from_score <= threat_score OR is_lowest)
GROUP BY ALL"""
