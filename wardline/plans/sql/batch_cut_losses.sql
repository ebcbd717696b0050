SELECT alert_type, window_start, source_ip, dest_ip,
    CAST(least(sum(parts.total), 9223372036854775807) AS BIGINT) AS total, count(*) AS batches,
    count(*) FILTER (parts.total >= threshold) AS batch_alerts,
    CASE batch_alerts WHEN 0 THEN 'missed' WHEN 1 THEN 'caught' ELSE 'repeated' END AS outcome
FROM {{batch_window_totals}} AS parts
GROUP BY alert_type, threshold, window_start, source_ip, dest_ip
HAVING sum(parts.total) >= threshold
