SELECT * FROM {{ip_scoreboard from lenient_logs}}
