-- The log rows with a time and both addresses.
SELECT * FROM {{logs}}
WHERE "timestamp" IS NOT NULL AND source_ip IS NOT NULL AND dest_ip IS NOT NULL
