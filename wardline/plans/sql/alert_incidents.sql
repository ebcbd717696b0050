WITH marked AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY source_ip ORDER BY event_time)
        > INTERVAL 30 MINUTE AS opens
    FROM {{weighted_alerts}}
    WHERE source_ip IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source_ip ORDER BY event_time) AS incident
    FROM marked
)
SELECT source_ip, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS alerts,
    CAST(sum(weight) AS BIGINT) AS score, arg_max(severity, weight) AS top_severity,
    list_sort(list(DISTINCT alert_type)) AS attack_types
FROM numbered
GROUP BY source_ip, incident
