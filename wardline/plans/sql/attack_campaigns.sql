WITH RECURSIVE rare AS MATERIALIZED (
    SELECT *
    FROM (
        SELECT DISTINCT request_path, source_ip
        FROM {{pattern_hits}}
        WHERE alert_type <> 'tool_based_attack' AND source_ip IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY request_path) BETWEEN 2 AND 5
),
reached AS (
    SELECT source_ip, source_ip AS other FROM rare
    UNION
    SELECT reached.source_ip, onward.source_ip
    FROM reached
    JOIN rare ON rare.source_ip = reached.other
    JOIN rare AS onward USING (request_path)
),
members AS (SELECT source_ip, min(other) AS campaign FROM reached GROUP BY source_ip)
SELECT DISTINCT source_ip, campaign, count(DISTINCT source_ip) OVER together AS members,
    count(DISTINCT request_path) OVER together AS shared_paths
FROM members JOIN rare USING (source_ip)
WINDOW together AS (PARTITION BY campaign)
