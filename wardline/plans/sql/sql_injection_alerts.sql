SELECT * FROM {{pattern_alerts}} WHERE alert_type = 'SQL_INJECTION'
