-- Without log_id, of which it only matters that it is unique.
SELECT logs.* EXCLUDE (partition_id, msg_offset), appended_at AT TIME ZONE 'UTC' AS received_at
FROM {{parse_records_lenient}} AS logs JOIN topic_records USING (partition_id, msg_offset)
