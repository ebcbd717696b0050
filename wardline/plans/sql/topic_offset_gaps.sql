SELECT partition_id, lag(msg_offset) OVER in_order + 1 AS first_missing,
    msg_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_records,
    lag(appended_at AT TIME ZONE 'UTC') OVER in_order AS before_at,
    appended_at AT TIME ZONE 'UTC' AS after_at
FROM topic_records
WINDOW in_order AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing_records > 0
