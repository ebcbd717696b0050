SELECT file_name, count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND len(pieces) < 10) AS short_lines,
    count(*) FILTER (is_data AND len(pieces) > len(header)) AS wide_lines,
    count(*) FILTER (is_data AND pieces = header) AS repeated_headers,
    [
        field FOR field IN [
            'timestamp', 'source_ip', 'dest_ip', 'protocol', 'action', 'threat_label', 'log_type',
            'bytes_transferred', 'user_agent', 'request_path'
        ] IF NOT list_contains(header[:10], field)
    ] AS missing_fields,
    header[2] AS key_field
FROM {{comma_cut_lines}}
GROUP BY file_name, header
