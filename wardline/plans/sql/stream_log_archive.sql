SELECT DISTINCT CAST("timestamp" AS DATE) AS log_date, * EXCLUDE (partition_id, msg_offset)
FROM {{parse_records_cleaned}}
