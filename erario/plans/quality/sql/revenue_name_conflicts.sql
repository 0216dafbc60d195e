WITH lines AS $_municipal,
pairs(code_column, code, name, n) AS (
    SELECT 'fuente_financiamiento', fuente_financiamiento, fuente_financiamiento_nombre, count(*)
    FROM lines GROUP BY ALL
    UNION ALL SELECT 'rubro', rubro, rubro_nombre, count(*) FROM lines GROUP BY ALL
)
SELECT code_column, code, count(*) AS name_count, sum(n)::BIGINT AS row_count,
    first(name ORDER BY n DESC, name) AS top_name, (sum(n) - max(n))::BIGINT AS other_rows
FROM pairs WHERE code || name IS NOT NULL GROUP BY code_column, code HAVING count(*) > 1
