SELECT row_no, measure, pregunta_id, answer, median(answer) OVER w AS median,
    4 * quantile_cont(answer, 0.75) OVER w - 3 * quantile_cont(answer, 0.25) OVER w AS upper_fence,
    count(*) OVER w AS group_size
FROM (UNPIVOT survey_answers ON respuesta_decimal, respuesta_entero INTO NAME measure VALUE answer)
WHERE pregunta_id > 0
WINDOW w AS (PARTITION BY pregunta_id, measure)
QUALIFY round(answer - upper_fence, 6) > 0
