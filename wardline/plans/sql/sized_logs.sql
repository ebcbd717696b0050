-- Log rows with their readable size as `bytes`.
SELECT *,
    TRY_CAST(regexp_extract(bytes_transferred, '^[ \t-\r]*([+-]?\d+)[ \t-\r]*$', 1) AS BIGINT)
        AS bytes
FROM {{logs}}
