WITH cut AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') || ',' AS text,
        regexp_extract_all(text, '("(?:[^"]|"")*"|[^",]*),', 1) AS fields,
        regexp_full_match(text, '(("([^"]|"")*"|[^",]*),){10,}') AS usable
    FROM csv_lines
),
unquoted AS (
    SELECT *, [
        nullif(regexp_replace(
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field),
            '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'
        ), '')
        FOR field IN list_reverse(fields[:10])
    ] AS texts
    FROM cut
),
accepted AS (
    SELECT file_name, texts, first(texts) OVER file AS names
    FROM unquoted
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
    QUALIFY usable AND first(usable) OVER file AND line_no > first(line_no) OVER file
),
timed AS (
    SELECT *,
        regexp_replace(texts[list_position(names, 'timestamp')], '[^0-9T:-]', '', 'g') AS repaired,
        TRY_CAST(repaired AS TIMESTAMP) AS "timestamp"
    FROM accepted
)
SELECT file_name, CAST("timestamp" AS DATE) AS log_date, "timestamp",
    texts[list_position(names, 'source_ip')] AS source_ip,
    texts[list_position(names, 'dest_ip')] AS dest_ip,
    texts[list_position(names, 'protocol')] AS protocol,
    texts[list_position(names, 'action')] AS action,
    texts[list_position(names, 'threat_label')] AS threat_label,
    texts[list_position(names, 'log_type')] AS log_type,
    TRY_CAST(
        regexp_extract(texts[list_position(names, 'bytes_transferred')], '^[+-]?\d+$') AS BIGINT
    ) AS bytes_transferred,
    texts[list_position(names, 'user_agent')] AS user_agent,
    texts[list_position(names, 'request_path')] AS request_path
FROM timed
WHERE strftime("timestamp", '%Y-%m-%dT%H:%M:%S') = repaired
