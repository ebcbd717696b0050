WITH trials AS (
    SELECT *, received_at > window_end + to_seconds(wait_seconds) AS dropped
    FROM (
        SELECT *, CAST(unnest([0, 60, 600, 3600, 86400, 604800]) AS BIGINT) AS wait_seconds
        FROM {{window_amounts}}
    )
),
windows AS (
    SELECT alert_type, wait_seconds, count(*) AS counted, count(*) FILTER (dropped) AS lost,
        sum(amount) >= threshold AS raised, sum(if(dropped, 0, amount)) >= threshold AS caught
    FROM trials
    GROUP BY alert_type, threshold, wait_seconds, window_start, source_ip, target
)
SELECT alert_type, wait_seconds, CAST(sum(counted) AS BIGINT) AS counted_rows,
    CAST(sum(lost) AS BIGINT) AS dropped_rows, count(*) FILTER (raised) AS alerts,
    count(*) FILTER (raised AND NOT caught) AS missed_alerts
FROM windows
GROUP BY ALL
