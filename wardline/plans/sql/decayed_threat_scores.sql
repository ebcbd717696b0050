SELECT ip_source, CAST(sum(weight) AS BIGINT) AS plain_score,
    sum(weight * pow(0.5, (epoch_us(newest) - epoch_us(detected_at)) / 86400e6 / 7))
        AS decayed_score,
    max(detected_at) AS last_seen
FROM (SELECT *, max(detected_at) OVER () AS newest FROM {{weighted_feed}})
WHERE ip_source IS NOT NULL
GROUP BY ip_source
