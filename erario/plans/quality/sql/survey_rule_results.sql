WITH rules(dimension, scored, names) AS (VALUES
    ('exactitud', true, ['application_year', 'statistics_month', 'negative_answer']),
    ('exactitud', false, ['statistics_ahead', 'bad_question']),
    ('consistencia', true,
        ['year_description', 'flag_undefined', 'flag_without_date', 'date_without_flag']),
    ('consistencia', false, ['mirror_mismatch', 'pending_with_date', 'state_mismatch']),
    ('integridad', true, ['bad_id']),
    ('integridad', false, ['bad_id_or_mirror']),
    ('razonabilidad', true, ['statistics_year', 'bad_period', 'extreme_answer']),
    ('razonabilidad', false, ['respuesta_decimal_top', 'respuesta_entero_top']),
    ('oportunidad', true,
        ['creation_unreadable', 'answer_before_creation', 'resolution_before_creation']),
    ('oportunidad', false,
        ['creation_outside_window', 'resolution_outside_window', 'future_year', 'stale_year']),
    ('unicidad', true, ['exact_copies']),
    ('unicidad', false, ['repeated_filed_answer', 'repeated_option', 'repeated_key']),
    ('validez', true, ['flag_invalid', 'record_state', 'bad_email']),
    ('validez', false, ['state_class'])
), copies AS (SELECT * EXCLUDE (row_no), count(*) AS n FROM survey_answers GROUP BY ALL),
found(rule, n) AS (
    SELECT rule, 1 FROM $survey_value_violations
    UNION ALL SELECT rule, 1 FROM $survey_date_violations
    UNION ALL SELECT 'bad_question', 1 FROM survey_answers WHERE pregunta_id < 1
    UNION ALL SELECT 'pending_with_date', 1 FROM survey_answers
        WHERE ind_resol_alcal_adjunto = 'P' AND @time(fecha_resol_alcal_adjunto) IS NOT NULL
    UNION ALL SELECT 'state_mismatch', 1 FROM survey_answers WHERE (estado = estado_registro) IS NOT TRUE
    UNION ALL SELECT 'bad_id_or_mirror', 1 FROM survey_answers WHERE
        least(sec_ejec, sec_ejec_1, formulario_id, formulario_id_1, pregunta_id, respuesta_id) < 1
    UNION ALL SELECT measure || '_top', 1 FROM $_answers
        QUALIFY round(value - quantile_cont(value, 0.99) OVER (PARTITION BY measure), 6) > 0
    UNION ALL SELECT 'future_year', 1 FROM survey_answers WHERE ano_aplicacion > 2026
    UNION ALL SELECT 'stale_year', 1 FROM survey_answers WHERE ano_aplicacion < 2010
    UNION ALL SELECT 'exact_copies', n FROM copies WHERE n > 1
    UNION ALL SELECT 'repeated_filed_answer', count(*) FROM survey_answers
        GROUP BY sec_ejec, formulario_id, ano_estadistica, mes_estadistica, pregunta_id, respuesta_id
        HAVING count(*) > 1
    UNION ALL SELECT 'repeated_option', count(*) FROM survey_answers
        GROUP BY sec_ejec, formulario_id_1, pregunta_id, respuesta_id HAVING count(*) > 1
    UNION ALL SELECT 'repeated_key', count(*) FROM survey_answers
        GROUP BY sec_ejec, ano_aplicacion, pregunta_id HAVING count(*) > 1
), counts AS (
    SELECT rule, dimension, scored, 'rows' AS unit, coalesce(sum(n), 0)::BIGINT AS problems
    FROM (SELECT *, unnest(names) AS rule FROM rules) LEFT JOIN found USING (rule) GROUP BY ALL
    UNION ALL
    SELECT column_name || '_missing', 'completitud', true, 'cells', null_count + blank_count
    FROM $survey_null_profile
)
SELECT *, @percent(problems, total_rows) AS percent
FROM (SELECT *, (SELECT count(*) FROM survey_answers) AS total_rows FROM counts)
