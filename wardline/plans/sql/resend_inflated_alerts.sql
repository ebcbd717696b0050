WITH events AS (
    SELECT * EXCLUDE (log_id, received_at), count(*) AS times FROM {{window_amounts}} GROUP BY ALL
)
SELECT alert_type, window_start, source_ip, target AS dest_ip,
    CAST(sum(times - 1) AS BIGINT) AS copies,
    CAST(least(sum(CAST(amount AS HUGEINT) * times), 9223372036854775807) AS BIGINT) AS total,
    CAST(greatest(least(sum(amount), 9223372036854775807), -9223372036854775808) AS BIGINT)
        AS total_without_copies,
    sum(amount) >= threshold AS stands
FROM events
GROUP BY alert_type, threshold, window_start, source_ip, target
HAVING total >= threshold AND copies > 0
