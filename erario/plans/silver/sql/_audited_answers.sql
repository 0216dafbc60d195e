-- Each answer with a full key as the strict cleaning leaves it, and the rule that drops it, if any.
WITH scope AS (
    SELECT * FROM survey_answers
    WHERE sec_ejec IS NOT NULL AND ano_aplicacion IS NOT NULL AND pregunta_id IS NOT NULL
), corrected AS (
    SELECT * REPLACE (
        if(respuesta_decimal >= 0, respuesta_decimal,
            coalesce(median(respuesta_decimal) FILTER (respuesta_decimal >= 0) OVER (), 0)) AS respuesta_decimal,
        if(respuesta_entero >= 0, respuesta_entero,
            coalesce(median(respuesta_entero) FILTER (respuesta_entero >= 0) OVER (), 0)) AS respuesta_entero),
        CASE WHEN pregunta_id < 1 THEN 'PREGUNTA_ID_invalida' WHEN sec_ejec < 1 THEN 'SEC_EJEC_invalido'
            WHEN ano_aplicacion NOT BETWEEN 2010 AND 2026 THEN 'ANO_APLICACION_fuera_rango' END AS dropped_by
    FROM $_filled_answers
), by_decimal AS (
    SELECT corrected.* REPLACE (coalesce(dropped_by, CASE WHEN
        round(respuesta_decimal - q[2] - 3 * (q[2] - q[1]), 6) > 0 THEN 'RESPUESTA_DECIMAL_outlier' END) AS dropped_by)
    FROM corrected,
        (SELECT quantile_cont(respuesta_decimal, [0.25, 0.75]) AS q FROM corrected WHERE dropped_by IS NULL)
), by_integer AS (
    SELECT by_decimal.* REPLACE (coalesce(dropped_by, CASE WHEN
        round(respuesta_entero - q[2] - 3 * (q[2] - q[1]), 6) > 0 THEN 'RESPUESTA_ENTERO_outlier' END) AS dropped_by)
    FROM by_decimal,
        (SELECT quantile_cont(respuesta_entero, [0.25, 0.75]) AS q FROM by_decimal WHERE dropped_by IS NULL)
), distinct_answers AS (SELECT * EXCLUDE (row_no), min(row_no) AS first_no FROM by_integer GROUP BY ALL)
SELECT * REPLACE (coalesce(dropped_by,
    CASE WHEN row_no NOT IN (SELECT first_no FROM distinct_answers) THEN 'duplicados_exactos'
        WHEN row_no > min(row_no) OVER (PARTITION BY dropped_by, sec_ejec, ano_aplicacion, pregunta_id)
            THEN 'duplicados_clave_negocio'
        WHEN coalesce(estado, '') NOT IN ('A', 'I') THEN 'ESTADO_invalido'
        WHEN coalesce(clasificacion, '') NOT IN ('A', 'B') THEN 'CLASIFICACION_invalida' END) AS dropped_by)
FROM by_integer
