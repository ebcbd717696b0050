WITH hits AS MATERIALIZED (
    SELECT DISTINCT source_ip, "timestamp", alert_type = 'tool_based_attack' AS is_probe
    FROM {{pattern_hits}}
),
prepared AS (
    SELECT source_ip, exploit."timestamp" AS exploit_time, max(probe."timestamp") AS probe_time
    FROM hits AS exploit JOIN hits AS probe USING (source_ip)
    WHERE probe.is_probe AND NOT exploit.is_probe AND probe."timestamp" < exploit."timestamp"
        AND probe."timestamp" >= exploit."timestamp" - INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT source_ip, window_start, volume_transferred, max(exploit_time) AS exploit_time,
    arg_max(probe_time, exploit_time) AS probe_time
FROM {{volume_alerts}} JOIN prepared USING (source_ip)
WHERE exploit_time < window_start AND exploit_time >= window_start - INTERVAL 24 HOUR
GROUP BY ALL
