WITH tried AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY source_ip) AS size
    FROM (
        SELECT DISTINCT source_ip, request_path
        FROM {{tool_alerts}}
        WHERE source_ip IS NOT NULL AND request_path IS NOT NULL
    )
    QUALIFY size >= 10
)
SELECT a.source_ip AS source_a, b.source_ip AS source_b, count(*) AS shared_paths,
    shared_paths / (a.size + b.size - shared_paths) AS similarity
FROM tried AS a JOIN tried AS b ON a.request_path = b.request_path AND a.source_ip < b.source_ip
GROUP BY a.source_ip, b.source_ip, a.size, b.size
HAVING similarity >= 0.5
