WITH RECURSIVE hops AS MATERIALIZED (
    SELECT source_ip, dest_ip, "timestamp"
    FROM {{contacts}}
    WHERE protocol = 'SSH' AND action = 'allowed'
),
exposures AS (
    SELECT dest_ip AS host_ip, success_time AS exposed_at, true AS breached
    FROM {{stream_breach_alerts}}
    UNION
    SELECT dest_ip, "timestamp", false
    FROM exposures JOIN hops ON source_ip = host_ip AND "timestamp" > exposed_at
)
SELECT DISTINCT ON (host_ip) * FROM exposures ORDER BY exposed_at, breached DESC
