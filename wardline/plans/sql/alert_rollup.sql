SELECT CASE grouping(alert_date, attack_type, severity)
        WHEN 0 THEN 'severity' WHEN 1 THEN 'type' WHEN 3 THEN 'day' ELSE 'all' END AS grain,
    alert_date, attack_type, severity, count(*) AS alerts, CAST(sum(weight) AS BIGINT) AS score,
    count(DISTINCT ip_source) AS sources
FROM {{weighted_feed}}
GROUP BY ROLLUP (alert_date, attack_type, severity)
HAVING alerts > 0
