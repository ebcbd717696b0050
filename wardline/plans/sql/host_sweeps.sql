SELECT date_trunc('minute', "timestamp") AS window_start, source_ip,
    count(DISTINCT dest_ip) AS destinations, count(*) AS log_rows,
    count(*) FILTER (action = 'blocked') AS blocked_rows
FROM {{contacts}}
GROUP BY ALL
HAVING destinations >= 10
