WITH rules AS MATERIALIZED (
    SELECT rule_id, alert_type, target_field, pattern, coalesce(weight, 2) AS weight,
        if(weights.weight IS NULL, 'low', severity) AS severity
    FROM site_rules LEFT JOIN {{severity_weights}} AS weights USING (severity)
    WHERE enabled AND try(regexp_matches('', pattern)) IS NOT NULL
),
texts AS (
    UNPIVOT (SELECT *, source_ip AS sender FROM {{logs}})
    ON source_ip, dest_ip, protocol, action, threat_label, log_type, bytes_transferred,
        user_agent, request_path
    INTO NAME target_field VALUE text
),
matches AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT target_field, text FROM texts) JOIN rules USING (target_field)
    WHERE regexp_matches(text, pattern)
)
SELECT log_id, alert_type, arg_max(severity, weight) AS severity,
    list(rule_id ORDER BY rule_id) AS rule_ids, sender AS source_ip, "timestamp" AS event_time
FROM texts JOIN matches USING (target_field, text)
GROUP BY ALL
