WITH instants AS (
    SELECT DISTINCT source_ip, dest_ip, "timestamp" AS event_time,
        count(*) OVER (
            PARTITION BY source_ip, dest_ip ORDER BY epoch_us("timestamp")
            RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
        ) AS attempts
    FROM {{logs}}
    WHERE action = 'blocked' AND "timestamp" IS NOT NULL
)
SELECT *, NOT EXISTS (
    SELECT 1 FROM {{brute_force_alerts}} AS alerts
    WHERE alerts.source_ip IS NOT DISTINCT FROM instants.source_ip
        AND alerts.dest_ip IS NOT DISTINCT FROM instants.dest_ip
        AND date_diff('minute', window_start, event_time) IN (0, 1)
) AS missed_by_minute
FROM instants
WHERE attempts >= 5
