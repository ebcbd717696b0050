SELECT ip_source,
    CAST(row_number() OVER (PARTITION BY ip_source ORDER BY detected_at DESC, alert_id) AS INTEGER)
        AS recency,
    alert_id, attack_type, severity, detected_at, threat_score,
    last_seen AT TIME ZONE 'UTC' AS last_seen
FROM {{weighted_feed}}
LEFT JOIN ip_counters USING (ip_source)
LEFT JOIN ip_metadata USING (ip_source)
WHERE ip_source IS NOT NULL
QUALIFY recency <= 5
