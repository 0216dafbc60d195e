WITH scope AS (SELECT * FROM survey_answers),
filled AS $_filled_answers,
medians AS (
    SELECT pregunta_id,
        median(respuesta_decimal) FILTER (respuesta_decimal >= 0) AS of_decimal,
        median(respuesta_entero) FILTER (respuesta_entero >= 0) AS of_integer
    FROM filled GROUP BY ALL
), survivors AS (
    SELECT filled.* REPLACE (
        if(respuesta_decimal < 0, coalesce(of_decimal, 0), respuesta_decimal) AS respuesta_decimal,
        if(respuesta_entero < 0, coalesce(of_integer, 0), respuesta_entero) AS respuesta_entero,
        @strip(respuesta_texto) AS respuesta_texto,
        estado_registro AS estado_registro_1,
        if(estado IN ('A', 'I'), estado, 'I') AS estado,
        if(clasificacion IN ('A', 'B'), clasificacion, 'A') AS clasificacion)
    FROM filled LEFT JOIN medians USING (pregunta_id)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY sec_ejec, ano_aplicacion, pregunta_id)
)
SELECT survivors.*,
    (round(respuesta_decimal - q[2] - 3 * (q[2] - q[1]), 6) > 0)::INT AS outlier_respuesta_decimal
FROM survivors, (SELECT quantile_cont(respuesta_decimal, [0.25, 0.75]) AS q FROM survivors)
WHERE ano_aplicacion BETWEEN 2010 AND 2026
