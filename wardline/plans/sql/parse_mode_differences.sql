SELECT source_ip, alert_type,
    count(*) FILTER (NOT cleaned) AS lenient_alerts, count(*) FILTER (cleaned) AS cleaned_alerts,
    (cleaned_alerts - lenient_alerts) * weight AS score_change
FROM (
    SELECT *, false AS cleaned FROM {{weighted_alerts from lenient_logs}}
    UNION ALL
    SELECT *, true FROM {{weighted_alerts from cleaned_logs}}
)
GROUP BY source_ip, alert_type, weight
HAVING lenient_alerts <> cleaned_alerts
