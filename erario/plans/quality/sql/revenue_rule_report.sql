WITH found AS (
    SELECT row_no, rule, dimension, severity AS fixed FROM $revenue_amount_violations WHERE dimension = 'exactitud'
    UNION ALL
    SELECT row_no, column_name || '_null', 'completitud', CASE WHEN column_name IN ('nivel_gobierno_nombre',
        'ejecutora_nombre', 'sec_ejec', 'departamento_ejecutora_nombre', 'rubro', 'rubro_nombre',
        'fuente_financiamiento', 'fuente_financiamiento_nombre', 'monto_pia', 'monto_pim', 'monto_recaudado')
        THEN 'ALTA' END
    FROM $_revenue_cells WHERE cell IS NULL
), counts AS (
    SELECT rule, dimension, fixed, count(*) AS problems,
        100 * count(*) / (SELECT count(*) FROM $_municipal) AS percent, min(row_no, 5) AS sample_row_nos
    FROM found GROUP BY rule, dimension, fixed
)
SELECT rule, dimension,
    coalesce(fixed, CASE WHEN percent > 10 THEN 'ALTA' WHEN percent > 5 THEN 'MEDIA' ELSE 'BAJA' END) AS severity,
    problems, percent, sample_row_nos
FROM counts
