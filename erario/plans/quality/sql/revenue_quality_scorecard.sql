WITH found(dimension, n) AS (
    SELECT dimension, 0 FROM $_dimensions
    UNION ALL SELECT dimension, 1 FROM $revenue_amount_violations
    UNION ALL SELECT dimension, 1 FROM $revenue_field_violations
    UNION ALL SELECT 'completitud', null_count FROM $revenue_null_profile WHERE critical
    UNION ALL SELECT 'consistencia', 1 FROM $revenue_name_conflicts
    UNION ALL SELECT 'oportunidad', 1 FROM $revenue_period_coverage WHERE missing OR incomplete
    UNION ALL SELECT 'unicidad', if(copy_rows > 1, 2, 1) FROM $revenue_duplicate_rows
), sums AS (
    SELECT dimension, (SELECT count(*) FROM $_municipal) AS total_rows, sum(n)::BIGINT AS problems
    FROM found GROUP BY dimension
)
SELECT *, @percent2(problems, total_rows) AS percent, total_rows - problems AS ok_rows,
    round(100 - percent, 2) AS ok_percent,
    CASE WHEN percent > 10 THEN 'CRÍTICO' WHEN percent > 2 THEN 'MODERADO' ELSE 'ACEPTABLE' END AS severity
FROM sums
