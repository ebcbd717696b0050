SELECT *, partition_id || ':' || msg_offset AS log_id FROM {{parse_records_lenient}}
