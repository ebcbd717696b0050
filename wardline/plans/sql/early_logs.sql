SELECT * FROM {{logs}} QUALIFY received_at < max(received_at) OVER () - INTERVAL 72 HOUR
