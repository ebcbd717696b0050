SELECT DISTINCT ON (window_start, source_ip, dest_ip)
    window_start, source_ip, dest_ip, attempts, "timestamp" AS success_time,
    log_id AS success_log_id
FROM {{attempt_totals}} JOIN {{logs}} USING (source_ip, dest_ip)
WHERE attempts >= 5 AND action = 'allowed' AND "timestamp" >= last_attempt
    AND "timestamp" < window_start + INTERVAL 11 MINUTE
ORDER BY "timestamp", log_id
