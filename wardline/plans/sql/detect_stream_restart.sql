-- Without the id and the write time, which no statement can foretell.
SELECT source_ip AS ip_source, alert_type AS attack_type, severity, event_time
FROM {{all_alerts from cleaned_logs}}
