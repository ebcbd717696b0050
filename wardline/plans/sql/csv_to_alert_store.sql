SELECT * FROM {{ip_scoreboard from replayed_logs}}
