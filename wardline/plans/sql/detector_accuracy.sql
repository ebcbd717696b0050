WITH logs AS MATERIALIZED (SELECT * FROM {{logs}}),
flags AS (
    SELECT log_id, alert_type FROM {{pattern_hits}}
    UNION ALL
    SELECT log_id, alert_type
    FROM logs JOIN {{brute_force_alerts}} AS alerts
        ON date_trunc('minute', "timestamp") = window_start
        AND logs.source_ip IS NOT DISTINCT FROM alerts.source_ip
        AND logs.dest_ip IS NOT DISTINCT FROM alerts.dest_ip
    WHERE action = 'blocked'
    UNION ALL
    SELECT log_id, alert_type
    FROM logs JOIN {{volume_alerts}} AS alerts
        ON time_bucket(INTERVAL 10 SECOND, "timestamp") = window_start
        AND logs.source_ip IS NOT DISTINCT FROM alerts.source_ip
),
types AS (
    SELECT alert_type FROM {{pattern_rules}}
    UNION SELECT unnest(['brute force', 'volume_attack', 'any'])
),
counts AS (
    SELECT alert_type,
        count(*) FILTER (threat_label IN ('suspicious', 'malicious')) AS true_positives,
        count(*) FILTER (threat_label = 'benign') AS false_positives,
        (SELECT count(*) FROM logs WHERE threat_label IN ('suspicious', 'malicious')) AS positives,
        (SELECT count(*) FROM logs WHERE threat_label = 'benign') AS negatives
    FROM types
    LEFT JOIN (SELECT * FROM flags UNION SELECT log_id, 'any' FROM flags) USING (alert_type)
    LEFT JOIN logs USING (log_id)
    GROUP BY alert_type
)
SELECT alert_type, true_positives, false_positives,
    positives - true_positives AS false_negatives, negatives - false_positives AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(positives, 0) AS recall_rate
FROM counts
