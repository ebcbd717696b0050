SELECT source_ip AS ip_source, CAST(sum(weight) AS BIGINT) AS threat_score,
    count(*) AS alert_count, max(event_time) AS last_seen,
    list_sort(list(DISTINCT alert_type)) AS attack_types
FROM {{weighted_alerts}}
WHERE source_ip IS NOT NULL
GROUP BY source_ip
