SELECT * FROM {{pattern_alerts}} WHERE alert_type = 'tool_based_attack'
