WITH raw AS $_municipal,
complete AS (SELECT * FROM raw WHERE sec_ejec IS NOT NULL AND ano_doc IS NOT NULL),
audited AS $_audited_lines,
hits(rule) AS (
    SELECT CASE WHEN sec_ejec IS NULL THEN 'SEC_EJEC_null' WHEN ano_doc IS NULL THEN 'ANO_DOC_null' END FROM raw
    UNION ALL
    SELECT unnest([
        CASE WHEN monto_pia IS NULL THEN 'MONTO_PIA_null' WHEN monto_pia < 0 THEN 'MONTO_PIA_negativo' END,
        CASE WHEN monto_pim IS NULL THEN 'MONTO_PIM_null' WHEN monto_pim < 0 THEN 'MONTO_PIM_negativo' END,
        CASE WHEN monto_recaudado IS NULL THEN 'MONTO_RECAUDADO_null'
            WHEN monto_recaudado < 0 THEN 'MONTO_RECAUDADO_negativo' END,
        CASE WHEN ejecutora_nombre IS NULL THEN 'EJECUTORA_NOMBRE_null' END,
        CASE WHEN nivel_gobierno_nombre IS DISTINCT FROM 'GOBIERNOS LOCALES' THEN 'nivel_nombre_incorrecto' END])
    FROM complete
    UNION ALL
    SELECT unnest([dropped_by, CASE WHEN raised THEN 'PIM_menor_PIA' END]) FROM audited
    UNION ALL
    SELECT 'tasa_ejecucion_alta' FROM audited
    WHERE monto_pim > 0 AND round(monto_recaudado - 1.5 * monto_pim, 6) > 0 AND coalesce(dropped_by, '') NOT IN
        ('UBIGEO_invalido', 'departamento_fuera_rango', 'MONTO_PIM_outlier', 'MONTO_RECAUDADO_outlier')
), rules(place, rule, dimension, action) AS (VALUES
    (1, 'SEC_EJEC_null', 'completitud', 'drop the row'),
    (2, 'ANO_DOC_null', 'completitud', 'drop the row'),
    (3, 'MONTO_PIA_null', 'completitud', 'set to the median by rubro, ano_doc'),
    (4, 'MONTO_PIM_null', 'completitud', 'set to the median by rubro, ano_doc'),
    (5, 'MONTO_RECAUDADO_null', 'completitud', 'fill with 0.0'),
    (6, 'EJECUTORA_NOMBRE_null', 'completitud', 'fill with ''EJECUTORA_'' and sec_ejec'),
    (7, 'MONTO_PIA_negativo', 'exactitud', 'set to the median by rubro, sec_ejec'),
    (8, 'MONTO_PIM_negativo', 'exactitud', 'set to the median by rubro, sec_ejec'),
    (9, 'MONTO_RECAUDADO_negativo', 'exactitud', 'set to the median by rubro, sec_ejec'),
    (10, 'PIM_menor_PIA', 'exactitud', 'raise to monto_pia'),
    (11, 'nivel_nombre_incorrecto', 'consistencia', 'set from nivel_gobierno'),
    (12, 'UBIGEO_invalido', 'integridad', 'drop the row'),
    (13, 'departamento_fuera_rango', 'integridad', 'drop the row'),
    (14, 'MONTO_PIM_outlier', 'razonabilidad', 'drop the row'),
    (15, 'MONTO_RECAUDADO_outlier', 'razonabilidad', 'drop the row'),
    (16, 'tasa_ejecucion_alta', 'razonabilidad', 'log only'),
    (17, 'anio_fuera_rango', 'oportunidad', 'drop the row'),
    (18, 'mes_invalido', 'oportunidad', 'drop the row'),
    (19, 'duplicados_exactos', 'unicidad', 'drop all but the first copy'),
    (20, 'duplicados_clave_negocio', 'unicidad', 'drop all but the first row of the key'),
    (21, 'fuente_financiamiento_invalida', 'validez', 'drop the row'))
SELECT (row_number() OVER (ORDER BY place))::INT AS step, rule, dimension, count(*) AS affected_rows, action
FROM hits JOIN rules USING (rule)
GROUP BY place, rule, dimension, action
