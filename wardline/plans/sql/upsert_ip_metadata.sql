SELECT ip_source, greatest(old.last_seen AT TIME ZONE 'UTC', new.last_seen) AS last_seen,
    list_sort(list_distinct(coalesce(old.attack_types, []) || coalesce(new.attack_types, [])))
        AS attack_types
FROM ip_metadata AS old FULL JOIN {{ip_scoreboard}} AS new USING (ip_source)
