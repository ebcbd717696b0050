-- Each log row once per window that counts it, with what it adds and what the window needs.
SELECT *, 'brute force' AS alert_type, date_trunc('minute', "timestamp") AS window_start,
    window_start + INTERVAL 60 SECOND AS window_end, dest_ip AS target, 1 AS amount, 5 AS threshold
FROM {{sized_logs}}
WHERE action = 'blocked' AND "timestamp" IS NOT NULL
UNION ALL
SELECT *, 'volume_attack', time_bucket(INTERVAL 10 SECOND, "timestamp") AS window_start,
    window_start + INTERVAL 10 SECOND, NULL, bytes, 10485760
FROM {{sized_logs}}
WHERE bytes IS NOT NULL AND "timestamp" IS NOT NULL
