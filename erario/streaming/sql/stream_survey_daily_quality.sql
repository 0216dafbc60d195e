SELECT created::DATE AS filing_day, count(*) AS answers, count(*) FILTER (ind_resol_alcal_adjunto = 'P') AS pending,
    count(*) FILTER ((sec_ejec > 0 AND pregunta_id > 0) IS NOT TRUE) AS bad_keys,
    count(*) FILTER (least(respuesta_decimal, respuesta_entero) < 0) AS negative_answers, max(created) AS last_created
FROM (SELECT *, @time(usuario_creacion_fecha) AS created FROM survey_answers) GROUP BY 1
