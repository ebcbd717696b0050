SELECT time_bucket(INTERVAL 10 SECOND, "timestamp") AS window_start, source_ip,
    CAST(greatest(least(sum(bytes), 9223372036854775807), -9223372036854775808) AS BIGINT)
        AS volume_transferred
FROM {{sized_logs}}
WHERE "timestamp" IS NOT NULL AND bytes IS NOT NULL
GROUP BY ALL
