SELECT log_id, source_ip, "timestamp" AS event_time, received_at,
    max("timestamp") OVER (
        ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS high_mark,
    (epoch_us(high_mark) - epoch_us("timestamp")) // 1000000 AS behind_seconds
FROM {{logs}}
QUALIFY "timestamp" < high_mark - INTERVAL 10 MINUTE
