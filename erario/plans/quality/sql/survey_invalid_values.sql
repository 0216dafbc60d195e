WITH invalid(field, value) AS (
    SELECT 'correo', correo FROM survey_answers
    WHERE NOT regexp_full_match(lower(@strip(correo)), '|[a-z0-9._%+-]+[@][a-z0-9.-]+[.][a-z]{2,}')
    UNION ALL
    SELECT 'clasificacion', clasificacion FROM survey_answers WHERE clasificacion NOT IN ('A', 'B', 'C', 'D', 'E')
)
SELECT field, value, (row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value))::INT AS rank,
    count(*) AS row_count, (sum(count(*)) OVER (PARTITION BY field))::BIGINT AS invalid_rows
FROM invalid GROUP BY field, value
QUALIFY field = 'clasificacion' OR rank <= 10
