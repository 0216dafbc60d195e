-- The enclosing statement's `scope` with its null answers filled and its states standardised.
SELECT * REPLACE (
    coalesce(respuesta_decimal, median(respuesta_decimal) FILTER (pregunta_id IS NOT NULL) OVER w, 0)
        AS respuesta_decimal,
    coalesce(respuesta_entero, median(respuesta_entero) FILTER (pregunta_id IS NOT NULL) OVER w, 0)
        AS respuesta_entero,
    coalesce(respuesta_texto, 'SIN RESPUESTA') AS respuesta_texto,
    upper(@strip(estado)) AS estado,
    upper(@strip(clasificacion)) AS clasificacion,
    sec_ejec AS sec_ejec_1,
    formulario_id AS formulario_id_1)
FROM scope WINDOW w AS (PARTITION BY pregunta_id)
