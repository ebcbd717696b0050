SELECT date_trunc('minute', "timestamp") AS window_start, source_ip, dest_ip,
    count(*) AS attempts, min(protocol) AS protocol, max("timestamp") AS last_attempt
FROM {{logs}}
WHERE action = 'blocked' AND "timestamp" IS NOT NULL
GROUP BY ALL
