WITH shown AS (
    SELECT ip_source, CAST(sum(weight) AS BIGINT) AS score, count(*) AS alerts,
        max(detected_at) AS newest, list(attack_type) AS types
    FROM {{weighted_feed}}
    WHERE ip_source IS NOT NULL
    GROUP BY ip_source
)
SELECT ip_source, coalesce(greatest(ip_counters.threat_score, score), 0) AS threat_score,
    coalesce(greatest(ip_counters.alert_count, alerts), 0) AS alert_count,
    greatest(ip_metadata.last_seen AT TIME ZONE 'UTC', newest) AS last_seen,
    list_sort(list_distinct(coalesce(ip_metadata.attack_types, []) || coalesce(types, [])))
        AS attack_types
FROM shown FULL JOIN ip_counters USING (ip_source) FULL JOIN ip_metadata USING (ip_source)
