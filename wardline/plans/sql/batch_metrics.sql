SELECT partition_id, batch_no, count(*) FILTER (kind = 'record') AS records,
    count(*) FILTER (kind = 'row') AS rows_kept,
    count(*) FILTER (alert_type = 'brute force') AS brute_force_alerts,
    count(*) FILTER (alert_type = 'volume_attack') AS volume_alerts,
    count(alert_type) - brute_force_alerts - volume_alerts AS pattern_alerts,
    rows_kept = 0 AS skipped
FROM (
    SELECT partition_id, (msg_offset - (msg_offset % 100 + 100) % 100) // 100 AS batch_no,
        'record' AS kind
    FROM topic_records
    UNION ALL BY NAME
    SELECT partition_id, batch_no, 'row' AS kind FROM {{cleaned_logs}}
    UNION ALL BY NAME
    SELECT partition_id, batch_no, alert_type FROM {{detect_stream_per_batch}}
)
GROUP BY partition_id, batch_no
