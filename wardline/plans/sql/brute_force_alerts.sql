SELECT window_start, source_ip, dest_ip, attempts, protocol,
    'brute force' AS alert_type, 'high' AS severity,
    'brute force detected : ' || attempts || ' attempts targeted to ' || dest_ip AS description
FROM {{attempt_totals}}
WHERE attempts >= 5
