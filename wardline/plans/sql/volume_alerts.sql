SELECT *, 'volume_attack' AS alert_type, 'high' AS severity,
    'volume attack detected : ' || volume_transferred || ' bytes transferred' AS description
FROM {{volume_totals}}
WHERE volume_transferred >= 10485760
