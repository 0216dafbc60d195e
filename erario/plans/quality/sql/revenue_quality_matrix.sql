WITH lines AS $_municipal,
faults AS (
    SELECT row_no, dimension FROM $revenue_amount_violations
    UNION SELECT row_no, dimension FROM $revenue_field_violations
    UNION SELECT row_no, 'unicidad' FROM $revenue_duplicate_rows
    UNION SELECT row_no, 'completitud' FROM lines
    WHERE ejecutora_nombre || departamento_ejecutora_nombre || rubro_nombre IS NULL
        OR monto_pia + monto_pim + monto_recaudado IS NULL
)
SELECT archivo_origen, count(DISTINCT row_no) AS total_rows,
    100 * count(*) FILTER (dimension = 'completitud') / total_rows AS completitud,
    100 * count(*) FILTER (dimension = 'exactitud') / total_rows AS exactitud,
    100 * count(*) FILTER (dimension = 'consistencia') / total_rows AS consistencia,
    100 * count(*) FILTER (dimension = 'integridad') / total_rows AS integridad,
    100 * count(*) FILTER (dimension = 'razonabilidad') / total_rows AS razonabilidad,
    100 * count(*) FILTER (dimension = 'oportunidad') / total_rows AS oportunidad,
    100 * count(*) FILTER (dimension = 'unicidad') / total_rows AS unicidad,
    100 * count(*) FILTER (dimension = 'validez') / total_rows AS validez
FROM lines LEFT JOIN faults USING (row_no) GROUP BY archivo_origen
