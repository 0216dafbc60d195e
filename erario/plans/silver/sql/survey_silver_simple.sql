WITH distinct_answers AS (
    SELECT min(row_no) AS row_no, * EXCLUDE (row_no) FROM survey_answers WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT * REPLACE (upper(@strip(estado)) AS estado)
FROM distinct_answers
WHERE respuesta_decimal >= 0 AND respuesta_entero >= 0 AND ano_aplicacion BETWEEN 2010 AND 2026
