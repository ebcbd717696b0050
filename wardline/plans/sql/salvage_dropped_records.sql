WITH spelled AS (
    SELECT *, regexp_extract(
        time_text,
        '^ *(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d)(?::(\d\d)(?:[.,]\d+)?)?'
            || ' ?(?:Z|UTC|([+-])(0\d|1[0-4]):?([0-5]\d))? *$',
        ['date', 'clock', 'seconds', 'sign', 'zone_hours', 'zone_minutes']
    ) AS parts
    FROM {{record_fields}} ANTI JOIN {{parse_records_cleaned}} USING (partition_id, msg_offset)
),
timed AS (
    SELECT *, parts.date || ' ' || parts.clock || ':' || lpad(parts.seconds, 2, '0') AS local_text,
        if(parts.sign = '-', -1, 1) * coalesce(
            TRY_CAST(parts.zone_hours AS INTEGER) * 60 + TRY_CAST(parts.zone_minutes AS INTEGER), 0
        ) AS minutes_ahead
    FROM spelled
)
SELECT partition_id, msg_offset,
    TRY_CAST(local_text AS TIMESTAMP) - to_minutes(minutes_ahead) AS "timestamp", source_ip,
    dest_ip, protocol, action, threat_label, log_type, bytes_transferred, user_agent, request_path,
    time_text AS timestamp_text
FROM timed
WHERE strftime(TRY_CAST(local_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = local_text
