WITH found(dimension, n) AS (
    SELECT dimension, 0 FROM $_dimensions
    UNION ALL SELECT dimension, problems FROM $registry_rule_results
    UNION ALL SELECT 'completitud', missing_count FROM $registry_null_profile
), sums AS (
    SELECT dimension, (SELECT count(*) FROM municipal_registry) AS total_rows, sum(n)::BIGINT AS problems,
        count(*) FILTER (n > 0) AS rules_fired
    FROM found GROUP BY dimension
)
SELECT dimension, total_rows, problems, @percent2(problems, total_rows) AS percent, rules_fired FROM sums
