SELECT partition_id, msg_offset,
    CASE WHEN payload_bytes IS NULL THEN 'null_payload'
        WHEN NOT is_object THEN 'not_json_object'
        WHEN time_text IS NULL THEN 'no_timestamp'
        ELSE 'bad_timestamp' END AS reason,
    time_text AS timestamp_text, payload_bytes
FROM {{record_fields}} ANTI JOIN {{parse_records_cleaned}} USING (partition_id, msg_offset)
