SELECT * FROM {{lenient_logs}}
SEMI JOIN (
    SELECT * FROM topic_records
    WHERE appended_at >= (SELECT max(appended_at) - INTERVAL 72 HOUR FROM topic_records)
) USING (partition_id, msg_offset)
