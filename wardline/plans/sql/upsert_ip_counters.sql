SELECT ip_source, coalesce(old.threat_score, 0) + coalesce(new.threat_score, 0) AS threat_score,
    coalesce(old.alert_count, 0) + coalesce(new.alert_count, 0) AS alert_count,
    CASE WHEN old.alert_count IS NULL THEN 'inserted'
        WHEN new.alert_count IS NULL THEN 'unchanged'
        ELSE 'updated' END AS outcome
FROM ip_counters AS old FULL JOIN {{ip_scoreboard}} AS new USING (ip_source)
