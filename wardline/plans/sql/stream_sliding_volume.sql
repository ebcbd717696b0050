SELECT window_start, source_ip,
    CAST(least(sum(bytes), 9223372036854775807) AS BIGINT) AS volume_transferred,
    second(window_start) % 10 = 0 AS aligned, 'volume_attack' AS alert_type, 'high' AS severity
FROM (
    SELECT *,
        time_bucket(INTERVAL 5 SECOND, "timestamp") - to_seconds(unnest([0, 5])) AS window_start
    FROM {{sized_logs}}
    WHERE "timestamp" IS NOT NULL
)
GROUP BY window_start, source_ip
HAVING sum(bytes) >= 10485760
