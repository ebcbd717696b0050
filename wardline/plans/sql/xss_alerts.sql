SELECT * FROM {{pattern_alerts}} WHERE alert_type = 'XSS_PATTERNS'
