SELECT alert_type, rule_no, count(log_id) AS hits, count(*) FILTER (rules = 1) AS sole_hits,
    count(*) FILTER (threat_label = 'benign') AS benign_hits, count(DISTINCT source_ip) AS sources
FROM {{pattern_rules}}
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY log_id, alert_type) AS rules FROM {{rule_matches}}
) USING (alert_type, rule_no)
GROUP BY ALL
