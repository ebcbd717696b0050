SELECT * FROM {{pattern_alerts}} WHERE alert_type = 'PATH_TRAVERSAL'
