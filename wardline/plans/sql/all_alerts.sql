WITH alerts AS (
    SELECT *, window_start AS event_time FROM {{stream_brute_force}}
    UNION ALL BY NAME
    SELECT *, window_start AS event_time FROM {{stream_volume}}
    UNION ALL BY NAME
    SELECT log_id, source_ip, protocol, user_agent, request_path, alert_type, severity,
        "timestamp" AS event_time
    FROM {{pattern_hits}}
)
SELECT
    left(sha256('{' || concat_ws(',',
        '"alert_type":' || to_json(alert_type), '"source_ip":' || to_json(source_ip),
        '"dest_ip":' || to_json(dest_ip), '"at":' || epoch_us(event_time), '"log_id":' || log_id
    ) || '}'), 32) AS alert_id,
    alert_type, severity, source_ip, dest_ip, protocol, user_agent, request_path, attempts,
    volume_transferred, description, event_time, window_start, window_end, log_id
FROM alerts
