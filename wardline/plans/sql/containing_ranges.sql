-- One row per source address of the logs and valid range that contains it.
WITH texts AS (
    SELECT source_ip AS text FROM {{logs}} UNION SELECT split_part(cidr, '/', 1) FROM network_ranges
),
numbers AS MATERIALIZED (
    SELECT text, list_reduce(octets, lambda number, octet: number * 256 + octet) AS number
    FROM (
        SELECT text, TRY_CAST(string_split(text, '.') AS BIGINT[]) AS octets
        FROM texts
        WHERE regexp_full_match(text, '(0|[1-9]\d{0,2})(\.(0|[1-9]\d{0,2})){3}')
    )
    WHERE list_max(octets) <= 255
),
ranges AS MATERIALIZED (
    SELECT network_name, trusted, number, TRY_CAST(split_part(cidr, '/', 2) AS INTEGER) AS length
    FROM network_ranges JOIN numbers ON text = split_part(cidr, '/', 1)
    WHERE regexp_full_match(cidr, '[^/]*/(0|[1-9]\d?)') AND length <= 32
)
SELECT source_ip, network_name, trusted, length
FROM (SELECT DISTINCT source_ip FROM {{logs}})
JOIN numbers ON text = source_ip
JOIN ranges ON numbers.number >> (32 - length) = ranges.number >> (32 - length)
