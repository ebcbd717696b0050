-- One row per log row and rule family that matches it.
SELECT DISTINCT * EXCLUDE (rule_no) FROM {{rule_matches}}
