WITH raw AS (SELECT *, regexp_full_match(padded, '\d{6}') IS TRUE AS well_formed FROM $_keyed_registry),
hits(rule) AS (
    SELECT CASE WHEN departamento IS NULL THEN 'Departamento_null' WHEN provincia IS NULL THEN 'Provincia_null'
        WHEN distrito IS NULL THEN 'Distrito_null' END
    FROM raw
    UNION ALL
    SELECT unnest([
        CASE WHEN NOT well_formed THEN 'Ubigeo_invalido' END,
        CASE WHEN (tipomuni BETWEEN 1 AND 5) IS NOT TRUE THEN 'Tipomuni_invalido' END,
        CASE WHEN composed IS NULL OR (well_formed AND padded <> composed) THEN 'Ubigeo_vs_codigos' END])
    FROM raw WHERE departamento || provincia || distrito IS NOT NULL
    UNION ALL
    SELECT dropped_by FROM $_audited_registry
), rules(place, rule, dimension, action) AS (VALUES
    (1, 'Departamento_null', 'completitud', 'drop the row'),
    (2, 'Provincia_null', 'completitud', 'drop the row'),
    (3, 'Distrito_null', 'completitud', 'drop the row'),
    (4, 'Ubigeo_invalido', 'exactitud', 'rebuild from the codes'),
    (5, 'Tipomuni_invalido', 'exactitud', 'set to the commonest valid value'),
    (6, 'Ubigeo_vs_codigos', 'consistencia', 'rebuild from the codes'),
    (7, 'ccdd_fuera_rango', 'integridad', 'drop the row'),
    (8, 'idmunici_nulo', 'integridad', 'drop the row'),
    (9, 'anio_diferente_2022', 'oportunidad', 'drop the row'),
    (10, 'duplicados_exactos', 'unicidad', 'drop all but the first copy'),
    (11, 'duplicados_ubigeo', 'unicidad', 'drop all but the first row of the key'),
    (12, 'Ubigeo_formato_invalido', 'validez', 'drop the row'))
SELECT (row_number() OVER (ORDER BY place))::INT AS step, rule, dimension, count(*) AS affected_rows, action
FROM hits JOIN rules USING (rule)
GROUP BY place, rule, dimension, action
