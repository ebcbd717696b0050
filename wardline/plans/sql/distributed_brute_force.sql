SELECT window_start, dest_ip, count(*) AS sources, CAST(sum(pairs.attempts) AS BIGINT) AS attempts,
    max(pairs.attempts) AS max_source_attempts
FROM {{attempt_totals from contacts}} AS pairs
GROUP BY ALL
HAVING sources >= 5
