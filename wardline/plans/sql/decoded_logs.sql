-- Log rows with the path percent-decoded twice and in lower case.
WITH RECURSIVE steps AS (
    SELECT *, request_path AS original_path, 0 AS step FROM {{logs}} WHERE request_path IS NOT NULL
    UNION ALL
    SELECT * REPLACE (
        coalesce(array_to_string([
            if(length(piece) = 3 AND piece <> '%00', chr(('0x' || piece[2:])::INTEGER), piece)
            FOR piece IN regexp_extract_all(request_path, '(?s)%[0-7][0-9a-fA-F]|.')
        ], ''), '') AS request_path,
        step + 1 AS step
    )
    FROM steps
    WHERE step < 2
)
SELECT * REPLACE (
    translate(request_path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS request_path
)
FROM steps
WHERE step = 2
