WITH totals AS (
    SELECT ip_source, count(*) AS alerts, CAST(sum(weight) AS BIGINT) AS score,
        max(detected_at) AS newest, list(DISTINCT attack_type) AS types
    FROM {{weighted_feed}}
    WHERE ip_source IS NOT NULL
    GROUP BY ip_source
),
findings AS (
    SELECT ip_source, unnest([
            CASE WHEN ip_counters.ip_source IS NULL THEN 'no_counters' END,
            CASE WHEN ip_metadata.ip_source IS NULL THEN 'no_metadata' END,
            CASE WHEN alert_count < coalesce(alerts, 0) OR threat_score < coalesce(score, 0)
                THEN 'counters_behind' END,
            CASE WHEN ip_metadata.ip_source IS NOT NULL AND alerts > 0
                AND (last_seen AT TIME ZONE 'UTC' >= newest) IS NOT TRUE
                THEN 'last_seen_behind' END,
            CASE WHEN ip_metadata.ip_source IS NOT NULL
                AND NOT list_has_all(coalesce(attack_types, []), types) THEN 'types_missing' END
        ]) AS problem,
        coalesce(alerts, 0) AS feed_alerts, coalesce(score, 0) AS feed_score
    FROM totals FULL JOIN ip_counters USING (ip_source) FULL JOIN ip_metadata USING (ip_source)
)
SELECT * FROM findings WHERE problem IS NOT NULL
