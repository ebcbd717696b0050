SELECT partition_id, msg_offset, TRY_CAST(repaired AS TIMESTAMP) AS "timestamp",
    * EXCLUDE (partition_id, msg_offset, payload_bytes, is_object, time_text, repaired)
FROM (SELECT *, regexp_replace(time_text, '[^0-9T:-]', '', 'g') AS repaired FROM {{record_fields}})
WHERE strftime("timestamp", '%Y-%m-%dT%H:%M:%S') = repaired
