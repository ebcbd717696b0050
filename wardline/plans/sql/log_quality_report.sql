SELECT CAST(received_at AS DATE) AS received_date, log_type, count(*) AS log_rows,
    count(*) FILTER ("timestamp" IS NULL) AS no_time,
    count(*) FILTER (source_ip IS NULL OR source_ip = '') AS no_source,
    count(*) FILTER (dest_ip IS NULL OR dest_ip = '') AS no_dest,
    count(*) FILTER (bytes IS NULL) AS unreadable_bytes,
    count(*) FILTER (
        action <> 'blocked' AND regexp_full_match(lower(action), '[ \t-\r]*blocked[ \t-\r]*')
    ) AS near_blocked,
    count(*) FILTER (received_at > "timestamp" + INTERVAL 60 SECOND) AS late_rows,
    count(*) FILTER (received_at < "timestamp") AS early_rows
FROM {{sized_logs}}
GROUP BY ALL
