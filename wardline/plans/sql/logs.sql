-- The stored log rows, with times as plain UTC timestamps.
SELECT * REPLACE (
    "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
    received_at AT TIME ZONE 'UTC' AS received_at
)
FROM network_logs
