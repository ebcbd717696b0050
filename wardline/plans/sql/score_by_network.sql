SELECT network_name, count(*) AS addresses,
    CAST(sum(scores.threat_score) AS BIGINT) AS threat_score,
    CAST(sum(alert_count) AS BIGINT) AS alert_count, max(scores.threat_score) AS max_score
FROM {{ip_scoreboard}} AS scores
LEFT JOIN (
    SELECT DISTINCT ON (source_ip) * FROM {{containing_ranges}} ORDER BY length DESC, network_name
) ON ip_source = source_ip
GROUP BY network_name
