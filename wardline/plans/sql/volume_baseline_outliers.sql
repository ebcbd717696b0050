WITH hours AS (
    SELECT source_ip, date_trunc('hour', "timestamp") AS hour_start,
        CAST(greatest(least(sum(bytes), 9223372036854775807), -9223372036854775808) AS BIGINT)
            AS hour_bytes
    FROM {{sized_logs}}
    WHERE "timestamp" IS NOT NULL AND source_ip IS NOT NULL AND bytes IS NOT NULL
    GROUP BY ALL
)
SELECT hours.*, count(*) AS baseline_hours,
    median(CAST(earlier.hour_bytes AS DOUBLE)) AS baseline_median
FROM hours JOIN hours AS earlier
    ON earlier.source_ip = hours.source_ip
    AND date_diff('hour', earlier.hour_start, hours.hour_start) BETWEEN 1 AND 72
GROUP BY ALL
HAVING baseline_hours >= 6 AND baseline_median > 0 AND hours.hour_bytes > 20 * baseline_median
