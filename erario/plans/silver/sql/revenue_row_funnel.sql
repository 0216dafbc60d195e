WITH complete AS (
    SELECT * EXCLUDE (row_no, archivo_origen) FROM $_municipal
    WHERE ejecutora_nombre || departamento_ejecutora_nombre || rubro_nombre IS NOT NULL
        AND monto_pia + monto_pim + monto_recaudado IS NOT NULL
), sizes(step, step_name, rows_left) AS (
    SELECT 0, 'all', count(*) FROM revenue_lines
    UNION ALL SELECT 1, 'scope', count(*) FROM $_municipal
    UNION ALL SELECT 2, 'critical_nulls', count(*) FROM complete
    UNION ALL SELECT 3, 'exact_copies', count(*) FROM (SELECT DISTINCT * FROM complete)
    UNION ALL SELECT 4, 'negative_amounts', count(*) FROM $revenue_silver_simple
)
SELECT s.step, s.step_name, p.rows_left AS rows_in, p.rows_left - s.rows_left AS rows_removed, s.rows_left,
    @percent(s.rows_left, base.rows_left) AS retention_percent
FROM sizes s JOIN sizes p ON p.step = s.step - 1 JOIN sizes base ON base.step = 1
