SELECT pieces[2] AS msg_key,
    texts[list_position(names, 'timestamp')] AS "timestamp",
    texts[list_position(names, 'source_ip')] AS source_ip,
    texts[list_position(names, 'dest_ip')] AS dest_ip,
    texts[list_position(names, 'protocol')] AS protocol,
    texts[list_position(names, 'action')] AS action,
    texts[list_position(names, 'threat_label')] AS threat_label,
    texts[list_position(names, 'log_type')] AS log_type,
    texts[list_position(names, 'bytes_transferred')] AS bytes_transferred,
    texts[list_position(names, 'user_agent')] AS user_agent,
    texts[list_position(names, 'request_path')] AS request_path
FROM (
    SELECT pieces, list_reverse(header[:10]) AS names, list_reverse(pieces[:10]) AS texts
    FROM {{comma_cut_lines}}
    WHERE is_data AND len(pieces) >= 10 AND len(header) >= 10
)
