WITH flags AS (
    SELECT row_no,
        ano_aplicacion IS DISTINCT FROM 2022 AS "exactitud application_year",
        (mes_estadistica BETWEEN 1 AND 12) IS NOT TRUE AS "exactitud statistics_month",
        ano_estadistica > ano_aplicacion AS "exactitud statistics_ahead",
        least(respuesta_decimal, respuesta_entero) < 0 AS "exactitud negative_answer",
        (ano_estadistica = ano_estadistica_desc) IS NOT TRUE AS "consistencia year_description",
        (ind_resol_alcal_adjunto IN ('A', 'P')) IS NOT TRUE AS "consistencia flag_undefined",
        (sec_ejec = sec_ejec_1 AND formulario_id = formulario_id_1 AND estado_registro = estado_registro_1)
            IS NOT TRUE AS "consistencia mirror_mismatch",
        least(sec_ejec, formulario_id, pregunta_id, respuesta_id) < 1 AS "integridad bad_id",
        (ano_estadistica BETWEEN 2000 AND 2030) IS NOT TRUE AS "razonabilidad statistics_year",
        periodo < 1 AS "razonabilidad bad_period",
        greatest(abs(respuesta_decimal), abs(respuesta_entero)) > 1e6 AS "razonabilidad extreme_answer",
        (ind_resol_alcal_adjunto IN ('A', 'P')) IS NOT TRUE AS "validez flag_invalid",
        (estado_registro = 'A' AND estado_registro_1 = 'A') IS NOT TRUE AS "validez record_state",
        (estado = 'A' AND clasificacion IN ('A', 'B', 'C', 'D', 'E')) IS NOT TRUE AS "validez state_class",
        @strip(correo) <> '' AND NOT regexp_full_match(lower(correo), '[a-z0-9._%+-]+@[a-z0-9.-]+[.][a-z]{2,}')
            AS "validez bad_email"
    FROM survey_answers
)
SELECT *, rule NOT IN ('statistics_ahead', 'mirror_mismatch', 'state_class') AS scored FROM $_broken_rules
