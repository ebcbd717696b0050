-- Without the id and the write time, which no statement can foretell.
SELECT ip_source, attack_type, severity, NULL AS event_time, false AS is_new FROM alert_feed
UNION ALL
SELECT source_ip, alert_type, severity, event_time, true FROM {{all_alerts}}
