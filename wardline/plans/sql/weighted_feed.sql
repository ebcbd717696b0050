SELECT alert_id, ip_source, attack_type, severity,
    detected_at AT TIME ZONE 'UTC' AS detected_at,
    CAST(alert_feed.detected_at AT TIME ZONE 'UTC' AS DATE) AS alert_date,
    coalesce(weight, 0) AS weight
FROM alert_feed LEFT JOIN {{severity_weights}} USING (severity)
