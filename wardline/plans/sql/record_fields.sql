-- Each topic record's ten fields as text. Payloads that aren't UTF-8 count as unreadable here.
WITH payloads AS (
    SELECT partition_id, msg_offset, octet_length(msg_value) AS payload_bytes,
        try(decode(msg_value)) AS text,
        CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END AS is_object
    FROM topic_records
),
entries AS (
    SELECT *, CASE WHEN is_object THEN text ELSE '{}' END AS object,
        list_reverse(json_keys(object)) AS names,
        list_reverse(json_extract_string(object, '$.*')) AS texts
    FROM payloads
)
SELECT partition_id, msg_offset, payload_bytes, is_object,
    texts[list_position(names, 'timestamp')] AS time_text,
    texts[list_position(names, 'source_ip')] AS source_ip,
    texts[list_position(names, 'dest_ip')] AS dest_ip,
    texts[list_position(names, 'protocol')] AS protocol,
    texts[list_position(names, 'action')] AS action,
    texts[list_position(names, 'threat_label')] AS threat_label,
    texts[list_position(names, 'log_type')] AS log_type,
    texts[list_position(names, 'bytes_transferred')] AS bytes_transferred,
    texts[list_position(names, 'user_agent')] AS user_agent,
    texts[list_position(names, 'request_path')] AS request_path
FROM entries
