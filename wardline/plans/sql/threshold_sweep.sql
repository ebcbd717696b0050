WITH tried AS (
    SELECT 'brute force' AS alert_type, unnest(range(2, 21)) AS threshold
    UNION ALL
    SELECT 'volume_attack', unnest([1, 2, 5, 10, 20, 50, 100]) * 1048576
),
totals AS (
    SELECT 'brute force' AS detector, source_ip, attempts AS total FROM {{attempt_totals}}
    UNION ALL
    SELECT 'volume_attack', source_ip, volume_transferred FROM {{volume_totals}}
)
SELECT alert_type, threshold, count(total) AS alerts, count(DISTINCT source_ip) AS sources
FROM tried LEFT JOIN totals ON alert_type = detector AND total >= threshold
GROUP BY ALL
