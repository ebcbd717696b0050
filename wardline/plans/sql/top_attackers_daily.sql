WITH days AS (
    SELECT alert_date, ip_source, CAST(sum(weight) AS BIGINT) AS score, count(*) AS alerts
    FROM {{weighted_feed}}
    WHERE ip_source IS NOT NULL
    GROUP BY ALL
)
SELECT days.alert_date,
    CAST(row_number() OVER (
        PARTITION BY days.alert_date ORDER BY days.score DESC, days.alerts DESC, days.ip_source
    ) AS INTEGER) AS place,
    days.ip_source, days.score, days.alerts, coalesce(earlier.score, 0) AS previous_score
FROM days LEFT JOIN days AS earlier
    ON earlier.ip_source = days.ip_source AND earlier.alert_date = days.alert_date - 1
QUALIFY place <= 10
