SELECT log_id, source_ip, protocol, user_agent, request_path, alert_type, severity
FROM {{pattern_hits}}
