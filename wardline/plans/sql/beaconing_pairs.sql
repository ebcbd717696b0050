WITH gaps AS (
    SELECT *, epoch("timestamp" - lag("timestamp") OVER (
        PARTITION BY log_date, source_ip, dest_ip ORDER BY "timestamp"
    )) AS gap
    FROM (
        SELECT DISTINCT CAST("timestamp" AS DATE) AS log_date, source_ip, dest_ip, "timestamp"
        FROM {{contacts}}
    )
)
SELECT log_date, source_ip, dest_ip, count(*) AS contacts, sum(gap) / count(gap) AS mean_gap,
    sqrt(greatest(count(gap) * sum(gap * gap) - sum(gap) * sum(gap), 0)) / sum(gap) AS jitter,
    min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM gaps
GROUP BY ALL
HAVING contacts >= 10 AND mean_gap >= 10 AND jitter <= 0.1
