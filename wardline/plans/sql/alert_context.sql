SELECT alert_type, window_start, source_ip, alerts.dest_ip, count(*) AS log_rows,
    count(*) FILTER (action = 'blocked') AS blocked_rows,
    count(DISTINCT logs.dest_ip) AS destinations,
    CASE WHEN count(bytes) > 0 THEN
        CAST(greatest(least(sum(bytes), 9223372036854775807), -9223372036854775808) AS BIGINT)
    END AS total_bytes,
    min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM (SELECT * FROM {{stream_brute_force}} UNION ALL BY NAME SELECT * FROM {{stream_volume}})
    AS alerts
JOIN {{sized_logs}} AS logs USING (source_ip)
WHERE "timestamp" >= window_start - INTERVAL 5 MINUTE
    AND "timestamp" < window_end + INTERVAL 5 MINUTE
GROUP BY ALL
