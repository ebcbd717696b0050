SELECT log_id, alert_type, severity, source_ip, original_path AS request_path,
    hits.request_path AS decoded_path
FROM {{pattern_hits from decoded_logs}} AS hits
ANTI JOIN {{pattern_alerts}} USING (log_id, alert_type)
