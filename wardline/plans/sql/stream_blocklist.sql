SELECT ip_source, CAST(sum(weight) AS BIGINT) AS threat_score, count(*) AS alert_count,
    min(detected_at) FILTER (so_far >= 100) AS listed_at,
    CAST(min(so_far) FILTER (so_far >= 100) AS BIGINT) AS score_at_listing
FROM (
    SELECT *, sum(weight) OVER (PARTITION BY ip_source ORDER BY detected_at) AS so_far
    FROM {{weighted_feed}}
    WHERE ip_source IS NOT NULL
)
GROUP BY ip_source
