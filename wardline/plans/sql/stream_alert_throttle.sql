WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT log_id, alert_type, source_ip, received_at
    FROM {{pattern_hits}}
    WHERE source_ip IS NOT NULL
),
notified AS (
    SELECT source_ip, alert_type, min(received_at) AS notified_at FROM alerts GROUP BY ALL
    UNION ALL
    SELECT source_ip, alert_type, min(received_at)
    FROM notified JOIN alerts USING (source_ip, alert_type)
    WHERE received_at >= notified_at + INTERVAL 10 MINUTE
    GROUP BY ALL
)
SELECT first(log_id ORDER BY received_at, log_id) AS log_id, alert_type, source_ip, notified_at,
    count(*) - 1 AS held_back
FROM notified JOIN alerts USING (source_ip, alert_type)
WHERE received_at >= notified_at AND received_at < notified_at + INTERVAL 10 MINUTE
GROUP BY ALL
