SELECT * FROM {{ip_scoreboard from recent_lenient_logs}}
