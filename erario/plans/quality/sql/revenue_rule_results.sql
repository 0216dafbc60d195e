WITH lines AS $_municipal,
rules(dimension, severity, scored, unit, names) AS (VALUES
    ('completitud', 'ALTA', true, 'rows', ['nivel_gobierno_null', 'ejecutora_nombre_null',
        'departamento_ejecutora_nombre_null', 'rubro_nombre_null', 'monto_pia_null',
        'monto_pim_null', 'monto_recaudado_null']),
    ('completitud', 'MEDIA', false, 'rows', ['esenciales_null']),
    ('exactitud', 'ALTA', true, 'rows', ['pia_negativos', 'pim_negativos', 'recaudado_negativos']),
    ('exactitud', 'MEDIA', true, 'rows', ['pim_menor_pia', 'recaudado_mayor_2xpim']),
    ('exactitud', 'MEDIA', false, 'rows',
        ['pim_menor_pia_estricto', 'recaudado_mayor_2xpim_estricto']),
    ('consistencia', 'MEDIA', true, 'rows', ['inconsist_nivel', 'inconsist_anio']),
    ('consistencia', 'MEDIA', true, 'codes', ['inconsist_fuente_financiamiento', 'inconsist_rubro']),
    ('integridad', 'MEDIA', true, 'rows',
        ['ubigeo_invalido', 'dpto_invalido', 'anio_invalido', 'mes_invalido', 'sec_ejec_vacio']),
    ('razonabilidad', 'MEDIA', true, 'rows',
        ['pia_cero', 'pim_extremo', 'recaudado_extremo', 'ejecucion_invalida']),
    ('oportunidad', 'MEDIA', true, 'rows', ['anios_fuera']),
    ('oportunidad', 'MEDIA', true, 'years', ['anios_faltantes', 'anios_incompletos']),
    ('oportunidad', 'MEDIA', false, 'years', ['anios_escasos']),
    ('unicidad', 'MEDIA', true, 'rows', ['duplicados_exactos', 'duplicados_clave_negocio']),
    ('unicidad', 'MEDIA', false, 'rows', ['duplicados_anuales']),
    ('validez', 'MEDIA', true, 'rows',
        ['nivel_invalido', 'rubro_invalido', 'fuente_invalida', 'montos_no_numericos']),
    ('validez', 'MEDIA', false, 'rows', ['nivel_nombre_invalido'])
), found(rule, n) AS (
    SELECT rule, 1 FROM $revenue_amount_violations
    UNION ALL SELECT rule, 1 FROM $revenue_field_violations
    UNION ALL SELECT column_name || '_null', null_count FROM $revenue_null_profile
    UNION ALL SELECT 'inconsist_' || code_column, 1 FROM $revenue_name_conflicts
    UNION ALL SELECT 'anios_faltantes', 1 FROM $revenue_period_coverage WHERE missing
    UNION ALL SELECT 'anios_incompletos', 1 FROM $revenue_period_coverage WHERE incomplete
    UNION ALL SELECT 'anios_escasos', 1 FROM $revenue_period_coverage WHERE low_volume
    UNION ALL SELECT 'duplicados_clave_negocio', 1 FROM $revenue_duplicate_rows
    UNION ALL SELECT 'duplicados_exactos', 1 FROM $revenue_duplicate_rows WHERE copy_rows > 1
    UNION ALL SELECT 'duplicados_anuales', count(*) FROM lines
        GROUP BY ano_doc, sec_ejec, rubro, generica, especifica_det HAVING count(*) > 1
    UNION ALL SELECT 'pim_menor_pia_estricto', 1 FROM lines WHERE monto_pim < monto_pia
    UNION ALL SELECT 'recaudado_mayor_2xpim_estricto', 1 FROM lines
        WHERE monto_recaudado > 2 * monto_pim
    UNION ALL SELECT 'esenciales_null', 1 FROM lines
        WHERE nivel_gobierno_nombre || ejecutora_nombre || sec_ejec || departamento_ejecutora_nombre
            || rubro || rubro_nombre || fuente_financiamiento || fuente_financiamiento_nombre
            || monto_pia || monto_pim || monto_recaudado IS NULL
    UNION ALL SELECT 'nivel_nombre_invalido', 1 FROM revenue_lines WHERE (nivel_gobierno_nombre
        IN ('GOBIERNO NACIONAL', 'GOBIERNOS REGIONALES', 'GOBIERNOS LOCALES')) IS NOT TRUE
), counts AS (
    SELECT rule, dimension, severity, scored, unit, coalesce(sum(n), 0)::BIGINT AS problems
    FROM (SELECT *, unnest(names) AS rule FROM rules) LEFT JOIN found USING (rule) GROUP BY ALL
)
SELECT *, @percent(problems, total_rows) AS percent
FROM (SELECT *, (SELECT count(*) FROM lines) AS total_rows FROM counts)
