SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, * EXCLUDE (window_start)
FROM {{volume_alerts}}
