-- The numbers of each family's built-in rules.
SELECT alert_type, CAST(unnest(generate_series(1, rules)) AS INTEGER) AS rule_no
FROM (
    VALUES ('tool_based_attack', 7), ('SQL_INJECTION', 17),
        ('XSS_PATTERNS', 6), ('PATH_TRAVERSAL', 8)
) AS families (alert_type, rules)
