WITH flags AS (
    SELECT sec_ejec, ano_aplicacion, @null_cells() > 0 AS incomplete,
        (estado = estado_registro) IS NOT TRUE AS state,
        (sec_ejec = sec_ejec_1) IS NOT TRUE AS unit,
        (formulario_id = formulario_id_1) IS NOT TRUE AS form
    FROM survey_answers
)
SELECT sec_ejec, ano_aplicacion, count(*) AS answers, count(*) FILTER (incomplete) AS incomplete_rows,
    count(*) FILTER (state) AS state_mismatches, count(*) FILTER (unit) AS unit_mismatches,
    count(*) FILTER (form) AS form_mismatches,
    count(*) FILTER (incomplete OR state OR unit OR form) AS faulty_rows,
    @percent(faulty_rows, answers) AS faulty_percent
FROM flags GROUP BY sec_ejec, ano_aplicacion
