SELECT partition_id, msg_offset,
    CASE WHEN strftime(TRY_CAST(time_text AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = time_text
        THEN TRY_CAST(time_text AS TIMESTAMP) END AS "timestamp",
    * EXCLUDE (partition_id, msg_offset, payload_bytes, is_object, time_text)
FROM {{record_fields}}
