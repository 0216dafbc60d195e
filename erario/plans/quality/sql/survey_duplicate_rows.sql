WITH answers AS (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (row_no))) AS content FROM survey_answers),
keyed AS (
    SELECT *, unnest(['row', 'key', 'answer', 'statistics']) AS basis, unnest([
        [dense_rank() OVER (ORDER BY content)],
        [sec_ejec, ano_aplicacion, pregunta_id],
        [sec_ejec, formulario_id_1, pregunta_id, respuesta_id],
        [sec_ejec, formulario_id, ano_estadistica, mes_estadistica, pregunta_id, respuesta_id]]) AS parts
    FROM answers
)
SELECT row_no, basis, count(*) OVER g AS group_rows, min(row_no) OVER g AS first_row_no,
    row_number() OVER (g ORDER BY row_no) AS occurrence,
    sec_ejec, ano_aplicacion, formulario_id_1, pregunta_id, respuesta_id, respuesta_texto
FROM keyed
WINDOW g AS (PARTITION BY basis, parts)
QUALIFY group_rows > 1
