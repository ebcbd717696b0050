-- Each window's total within each batch of 100 offsets, and the threshold that it must reach.
SELECT partition_id, batch_no, 'brute force' AS alert_type, 5 AS threshold,
    date_trunc('minute', "timestamp") AS window_start, source_ip, dest_ip, count(*) AS total
FROM {{cleaned_logs}}
WHERE action = 'blocked'
GROUP BY ALL
UNION ALL
SELECT partition_id, batch_no, 'volume_attack', 10485760,
    time_bucket(INTERVAL 10 SECOND, "timestamp"), source_ip, NULL, sum(bytes)
FROM {{sized_logs from cleaned_logs}}
GROUP BY ALL
