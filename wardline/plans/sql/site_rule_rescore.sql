WITH added AS (
    SELECT source_ip AS ip_source, sum(weight) AS added_score, count(*) AS alerts
    FROM {{site_rule_alerts}} JOIN {{severity_weights}} USING (severity)
    WHERE source_ip IS NOT NULL
    GROUP BY ALL
),
scores AS (
    SELECT ip_source, threat_score AS old_score,
        CAST(coalesce(threat_score, 0) + coalesce(added_score, 0) AS BIGINT) AS new_score,
        coalesce(alerts, 0) AS added_alerts
    FROM {{ip_scoreboard}} FULL JOIN added USING (ip_source)
)
SELECT *,
    CASE WHEN old_score IS NOT NULL THEN rank() OVER (ORDER BY old_score DESC NULLS LAST) END
        AS old_rank,
    rank() OVER (ORDER BY new_score DESC) AS new_rank
FROM scores
