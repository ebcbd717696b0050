WITH kept AS MATERIALIZED (SELECT * FROM {{sized_logs from cleaned_logs}}),
items AS (
    SELECT partition_id, batch_no, 'received' AS section, msg_offset, "timestamp" AS event_time,
        source_ip, action AS detail, request_path
    FROM kept
    UNION ALL
    SELECT partition_id, batch_no, 'pattern', msg_offset, "timestamp", source_ip, alert_type,
        request_path
    FROM {{pattern_hits from cleaned_logs}}
    UNION ALL
    SELECT partition_id, batch_no, 'brute_force', min(msg_offset),
        date_trunc('minute', "timestamp") AS window_start, source_ip, 'brute force', NULL
    FROM kept
    WHERE action = 'blocked'
    GROUP BY partition_id, batch_no, window_start, source_ip, dest_ip
    HAVING count(*) >= 5
    UNION ALL
    SELECT partition_id, batch_no, 'volume', min(msg_offset),
        time_bucket(INTERVAL 10 SECOND, "timestamp") AS window_start, source_ip, 'volume_attack',
        NULL
    FROM kept
    GROUP BY partition_id, batch_no, window_start, source_ip
    HAVING sum(bytes) >= 10485760
)
SELECT partition_id, batch_no, section,
    CAST(row_number() OVER (one_section ORDER BY msg_offset, detail) AS INTEGER) AS slot,
    count(*) OVER one_section AS found, event_time, source_ip, detail, request_path
FROM items
WINDOW one_section AS (PARTITION BY partition_id, batch_no, section)
QUALIFY slot <= if(section = 'received', 3, 5)
