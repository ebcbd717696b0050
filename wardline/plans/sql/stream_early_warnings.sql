WITH running AS (
    SELECT *, sum(amount) OVER (
        PARTITION BY alert_type, window_start, source_ip, target ORDER BY received_at, log_id
    ) AS so_far
    FROM {{window_amounts}}
)
SELECT DISTINCT ON (alert_type, window_start, source_ip, target)
    alert_type, window_start, source_ip, target AS dest_ip, log_id, received_at AS warned_at,
    CAST(least(so_far, 9223372036854775807) AS BIGINT) AS total
FROM running
WHERE so_far >= threshold
ORDER BY received_at, log_id
