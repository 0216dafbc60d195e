WITH counts AS (
    SELECT column_name, count(row_no) AS n, n - count(cell) AS null_count,
        count(*) FILTER (@strip(cell) = '') AS blank_count,
        column_name IN ('nivel_gobierno', 'ejecutora_nombre', 'departamento_ejecutora_nombre', 'rubro_nombre',
            'monto_pia', 'monto_pim', 'monto_recaudado') AS critical
    FROM (DESCRIBE revenue_lines) LEFT JOIN $_revenue_cells USING (column_name)
    WHERE column_name <> 'row_no' GROUP BY column_name
)
SELECT column_name, null_count, blank_count, @percent2(null_count, n) AS percent, critical,
    CASE WHEN critical AND null_count > 0 OR percent > 10 THEN 'CRÍTICO' WHEN percent > 2 THEN 'MODERADO'
        ELSE 'ACEPTABLE' END AS severity
FROM counts
