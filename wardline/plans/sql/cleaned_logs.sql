SELECT *, partition_id || ':' || msg_offset AS log_id,
    (msg_offset - (msg_offset % 100 + 100) % 100) // 100 AS batch_no
FROM {{parse_records_cleaned}}
