WITH RECURSIVE edges AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY source_ip) AS degree
    FROM (
        SELECT DISTINCT source_ip, dest_ip
        FROM {{logs}}
        WHERE action = 'allowed' AND source_ip <> dest_ip
    )
),
hosts AS MATERIALIZED (
    SELECT coalesce(ends.host_ip, ip_source) AS host_ip, coalesce(scores.threat_score, 0) AS score,
        score / sum(scores.threat_score) OVER () AS share
    FROM (SELECT source_ip AS host_ip FROM edges UNION SELECT dest_ip FROM edges) AS ends
    FULL JOIN {{ip_scoreboard}} AS scores ON ends.host_ip = ip_source
),
risks AS (
    SELECT host_ip, share AS risk, 0 AS pass FROM hosts WHERE share IS NOT NULL
    UNION ALL
    SELECT host_ip, 0.15 * share + 0.85 * (coalesce(received, 0) + stranded * share), pass + 1
    FROM hosts
    LEFT JOIN (
        SELECT dest_ip, sum(risk / degree) AS received
        FROM risks JOIN edges ON source_ip = host_ip
        GROUP BY dest_ip
    ) ON dest_ip = host_ip
    JOIN (
        SELECT pass, sum(if(host_ip IN (SELECT source_ip FROM edges), 0, risk)) AS stranded
        FROM risks
        GROUP BY pass
    ) ON pass < 10
)
SELECT host_ip, score AS threat_score, risk FROM risks JOIN hosts USING (host_ip) WHERE pass = 10
