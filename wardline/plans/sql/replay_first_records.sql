SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS record_no,
    line_no, pieces[2] AS msg_key
FROM {{comma_cut_lines}}
WHERE is_data AND len(pieces) >= 10 AND len(header) >= 10
QUALIFY record_no <= 1000
