WITH feed AS (SELECT *, alert_date > max(alert_date) OVER () - 14 AS stays FROM {{weighted_feed}})
SELECT if(stays, 'feed', 'archive') AS storage, if(stays, feed.alert_id, NULL) AS alert_id,
    alert_date, ip_source, attack_type, severity, count(*) AS alerts,
    max(detected_at) AS last_detected_at
FROM feed
GROUP BY ALL
