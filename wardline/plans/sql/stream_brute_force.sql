SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, * EXCLUDE (window_start)
FROM {{brute_force_alerts}}
