SELECT log_id, alert_type, severity, source_ip, network_name IS NOT NULL AS suppressed, network_name
FROM {{pattern_alerts}}
LEFT JOIN (
    SELECT DISTINCT ON (source_ip) *
    FROM {{containing_ranges}}
    WHERE trusted
    ORDER BY length DESC, network_name
) USING (source_ip)
