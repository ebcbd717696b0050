-- Every CSV line cut at each comma into stripped `pieces`, beside its file's `header`.
SELECT *, first(pieces) OVER file AS header, line_no > first(line_no) OVER file AS is_data
FROM (
    SELECT file_name, line_no, [
        regexp_replace(piece, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
        FOR piece IN string_split(line, ',')
    ] AS pieces
    FROM csv_lines
)
WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
