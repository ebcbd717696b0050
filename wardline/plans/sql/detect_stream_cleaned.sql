SELECT * FROM {{ip_scoreboard from cleaned_logs}}
