-- One row per log row and built-in rule that matches it; the rules stand in their order.
WITH texts AS (
    -- With every kind of line break turned into the one that a dot doesn't match.
    SELECT *,
        regexp_replace(user_agent, '[\r\x{85}\x{2028}\x{2029}]', chr(10), 'g') AS agent,
        regexp_replace(request_path, '[\r\x{85}\x{2028}\x{2029}]', chr(10), 'g') AS path
    FROM {{logs}}
),
families AS (
    SELECT * EXCLUDE (agent, path),
        unnest(['tool_based_attack', 'SQL_INJECTION', 'XSS_PATTERNS', 'PATH_TRAVERSAL'])
            AS alert_type,
        unnest(['medium', 'critical', 'high', 'high']) AS severity,
        unnest([
            [
                regexp_matches(agent, '(?i)sqlmap'),
                regexp_matches(agent, '(?i)sqlninja'),
                regexp_matches(agent, '(?i)sqldict'),
                regexp_matches(agent, '(?i)dirb'),
                regexp_matches(agent, '(?i)gobuster'),
                regexp_matches(agent, '(?i)nikto'),
                regexp_matches(agent, '(?i)nmap.*script')
            ],
            [
                regexp_matches(path, '(?i)\bselect\b.*\bfrom\b'),
                regexp_matches(path, '(?i)\binsert\b.*\binto\b'),
                regexp_matches(path, '(?i)\bupdate\b.*\bset\b'),
                regexp_matches(path, '(?i)\bdelete\b.*\bfrom\b'),
                regexp_matches(path, '(?i)\bdrop\b.*\b(table|database)\b'),
                regexp_matches(path, '(?i)\bcreate\b.*\b(table|database)\b'),
                regexp_matches(path, '(?i)\balter\b.*\b(table|database)\b'),
                regexp_matches(path, '(?i)\btruncate\b.*\btable\b'),
                regexp_matches(path, '(?i)or\b.*=.*\b'),
                regexp_matches(path, '(?i)and\b.*=.*\b'),
                regexp_matches(request_path, '\b1[ \t-\r]*=[ \t-\r]*1\b'),
                regexp_matches(request_path, '\b1[ \t-\r]*=[ \t-\r]*2\b'),
                regexp_matches(path, '(?i)\btrue\b.*\b=true\b'),
                regexp_matches(path, '(?i)\bfalse\b.*\b=false\b'),
                regexp_matches(path, '--+'),
                regexp_matches(path, '/\*.*\*/'),
                regexp_matches(path, '\b#\b')
            ],
            [
                regexp_matches(path, '<script[^>]*>.*?</script>'),
                regexp_matches(path, '<script[^>]*>'),
                contains(path, '</script>'),
                contains(path, 'javascript:'),
                contains(path, 'vbscript:'),
                contains(path, 'data:text/html')
            ],
            [
                contains(path, step) FOR step IN [
                    '../', '..\', '..%2f', '..%5c', '%2e%2e%2f', '%2e%2e%5c', '..%252f', '..%255c'
                ]
            ]
        ]) AS found
    FROM texts
)
SELECT * EXCLUDE (found, matched)
FROM (
    SELECT *, unnest(found) AS matched, CAST(generate_subscripts(found, 1) AS INTEGER) AS rule_no
    FROM families
    WHERE list_contains(found, true)
)
WHERE matched
