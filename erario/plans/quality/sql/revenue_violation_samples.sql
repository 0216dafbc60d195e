WITH flags AS (
    SELECT row_no,
        COLUMNS('^(ejecutora_nombre|departamento_ejecutora_nombre|rubro_nombre|monto_.*)$') IS NULL
            AS "completitud \0_null",
        nivel_gobierno_nombre || ejecutora_nombre || sec_ejec || departamento_ejecutora_nombre
            || rubro || rubro_nombre || fuente_financiamiento || fuente_financiamiento_nombre
            || monto_pia || monto_pim || monto_recaudado IS NULL AS "completitud esenciales_null",
        monto_pim < monto_pia AS "exactitud pim_menor_pia_estricto",
        monto_recaudado > 2 * monto_pim AS "exactitud recaudado_mayor_2xpim_estricto",
        count(*) OVER (PARTITION BY ano_doc, sec_ejec, rubro, generica, especifica_det) > 1
            AS "unicidad duplicados_anuales"
    FROM $_municipal
), violations AS (
    SELECT row_no, rule, dimension FROM $revenue_amount_violations
    UNION ALL SELECT * FROM $revenue_field_violations
    UNION ALL SELECT * FROM $_broken_rules
    UNION ALL SELECT row_no, 'duplicados_clave_negocio', 'unicidad' FROM $revenue_duplicate_rows
    UNION ALL SELECT row_no, 'duplicados_exactos', 'unicidad' FROM $revenue_duplicate_rows WHERE copy_rows > 1
    UNION ALL SELECT row_no, 'nivel_nombre_invalido', 'validez' FROM revenue_lines WHERE (nivel_gobierno_nombre
        IN ('GOBIERNO NACIONAL', 'GOBIERNOS REGIONALES', 'GOBIERNOS LOCALES')) IS NOT TRUE
)
SELECT rule, dimension, (row_number() OVER (PARTITION BY rule ORDER BY row_no))::INT AS place,
    revenue_lines.*
FROM violations JOIN revenue_lines USING (row_no)
QUALIFY place <= 10
