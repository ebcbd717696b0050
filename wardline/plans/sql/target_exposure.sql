WITH alerts AS (
    SELECT *, sum(weight) OVER (PARTITION BY dest_ip, source_ip) AS source_score
    FROM (
        SELECT dest_ip, source_ip, alert_type, severity FROM {{brute_force_alerts}}
        UNION ALL
        SELECT dest_ip, source_ip, alert_type, severity FROM {{pattern_hits}}
    ) JOIN {{severity_weights}} USING (severity)
    WHERE dest_ip IS NOT NULL
)
SELECT dest_ip, count(*) FILTER (alert_type = 'brute force') AS brute_force,
    count(*) FILTER (alert_type = 'tool_based_attack') AS tool,
    count(*) FILTER (alert_type = 'SQL_INJECTION') AS sql_injection,
    count(*) FILTER (alert_type = 'XSS_PATTERNS') AS xss,
    count(*) FILTER (alert_type = 'PATH_TRAVERSAL') AS path_traversal,
    CAST(sum(weight) AS BIGINT) AS score, count(DISTINCT source_ip) AS attackers,
    first(source_ip ORDER BY source_score DESC, source_ip) FILTER (source_ip IS NOT NULL)
        AS top_attacker
FROM alerts
GROUP BY dest_ip
