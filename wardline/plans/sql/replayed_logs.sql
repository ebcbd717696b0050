SELECT * REPLACE (TRY_CAST(repaired AS TIMESTAMP) AS "timestamp"), row_number() OVER () AS log_id
FROM (
    SELECT *, regexp_replace("timestamp", '[^0-9T:-]', '', 'g') AS repaired
    FROM {{replay_csv_to_topic}}
)
WHERE strftime(TRY_CAST(repaired AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = repaired
