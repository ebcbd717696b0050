SELECT final.alert_type, final.source_ip, final.dest_ip, final.event_time, final.log_id,
    final.attempts, final.volume_transferred, CAST(final.event_time AS DATE) AS alert_date,
    CASE WHEN early.alert_type IS NULL THEN 'inserted'
        WHEN early.attempts <> final.attempts
            OR early.volume_transferred <> final.volume_transferred THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM {{all_alerts}} AS final LEFT JOIN {{all_alerts from early_logs}} AS early USING (alert_id)
