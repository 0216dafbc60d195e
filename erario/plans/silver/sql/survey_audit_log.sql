WITH hits(rule) AS (
    SELECT CASE WHEN sec_ejec IS NULL THEN 'SEC_EJEC_null' WHEN ano_aplicacion IS NULL THEN 'ANO_APLICACION_null'
        WHEN pregunta_id IS NULL THEN 'PREGUNTA_ID_null' END
    FROM survey_answers
    UNION ALL
    SELECT unnest([
        CASE WHEN respuesta_decimal IS NULL THEN 'RESPUESTA_DECIMAL_null'
            WHEN respuesta_decimal < 0 THEN 'RESPUESTA_DECIMAL_negativa' END,
        CASE WHEN respuesta_entero IS NULL THEN 'RESPUESTA_ENTERO_null'
            WHEN respuesta_entero < 0 THEN 'RESPUESTA_ENTERO_negativa' END,
        CASE WHEN respuesta_texto IS NULL THEN 'RESPUESTA_TEXTO_null' END,
        CASE WHEN pregunta_id > 0 AND (sec_ejec = sec_ejec_1) IS NOT TRUE THEN 'SEC_EJEC_vs_SEC_EJEC_1' END,
        CASE WHEN pregunta_id > 0 AND (formulario_id = formulario_id_1) IS NOT TRUE
            THEN 'FORMULARIO_ID_vs_FORMULARIO_ID_1' END])
    FROM survey_answers WHERE sec_ejec IS NOT NULL AND ano_aplicacion IS NOT NULL AND pregunta_id IS NOT NULL
    UNION ALL
    SELECT dropped_by FROM $_audited_answers
), rules(place, rule, dimension, action) AS (VALUES
    (1, 'SEC_EJEC_null', 'completitud', 'drop the row'),
    (2, 'ANO_APLICACION_null', 'completitud', 'drop the row'),
    (3, 'PREGUNTA_ID_null', 'completitud', 'drop the row'),
    (4, 'RESPUESTA_DECIMAL_null', 'completitud', 'set to the median by pregunta_id'),
    (5, 'RESPUESTA_ENTERO_null', 'completitud', 'set to the median by pregunta_id'),
    (6, 'RESPUESTA_TEXTO_null', 'completitud', 'fill with ''SIN RESPUESTA'''),
    (7, 'RESPUESTA_DECIMAL_negativa', 'exactitud', 'set to the median'),
    (8, 'RESPUESTA_ENTERO_negativa', 'exactitud', 'set to the median'),
    (9, 'PREGUNTA_ID_invalida', 'exactitud', 'drop the row'),
    (10, 'SEC_EJEC_vs_SEC_EJEC_1', 'consistencia', 'copy from sec_ejec'),
    (11, 'FORMULARIO_ID_vs_FORMULARIO_ID_1', 'consistencia', 'copy from formulario_id'),
    (12, 'SEC_EJEC_invalido', 'integridad', 'drop the row'),
    (13, 'ANO_APLICACION_fuera_rango', 'integridad', 'drop the row'),
    (14, 'RESPUESTA_DECIMAL_outlier', 'razonabilidad', 'drop the row'),
    (15, 'RESPUESTA_ENTERO_outlier', 'razonabilidad', 'drop the row'),
    (16, 'duplicados_exactos', 'unicidad', 'drop all but the first copy'),
    (17, 'duplicados_clave_negocio', 'unicidad', 'drop all but the first row of the key'),
    (18, 'ESTADO_invalido', 'validez', 'drop the row'),
    (19, 'CLASIFICACION_invalida', 'validez', 'drop the row'))
SELECT (row_number() OVER (ORDER BY place))::INT AS step, rule, dimension, count(*) AS affected_rows, action
FROM hits JOIN rules USING (rule)
GROUP BY place, rule, dimension, action
