SELECT partition_id, batch_no, alert_type, 'high' AS severity, source_ip,
    window_start AS event_time, dest_ip,
    CAST(CASE WHEN alert_type = 'brute force' THEN total END AS BIGINT) AS attempts,
    CAST(CASE WHEN alert_type = 'volume_attack' THEN least(total, 9223372036854775807) END
        AS BIGINT) AS volume_transferred
FROM {{batch_window_totals}}
WHERE total >= threshold
UNION ALL BY NAME
SELECT partition_id, batch_no, alert_type, severity, source_ip, "timestamp" AS event_time
FROM {{pattern_hits from cleaned_logs}}
