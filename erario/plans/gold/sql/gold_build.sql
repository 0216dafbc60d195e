WITH answers AS (
    SELECT *, count(*) OVER (PARTITION BY sec_ejec, ano_aplicacion, estado) AS state_rows FROM $survey_silver_repair
), summaries AS (
    SELECT sec_ejec, ano_aplicacion AS ano_doc, count(respuesta_id) AS survey_respuestas,
        avg(respuesta_decimal) AS survey_decimal_prom, avg(respuesta_entero) AS survey_entero_prom,
        first(estado ORDER BY state_rows DESC, estado) AS survey_estado_moda
    FROM answers GROUP BY ALL
)
SELECT * FROM $_located_lines LEFT JOIN summaries USING (sec_ejec, ano_doc)
