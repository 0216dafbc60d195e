WITH dated AS (
    SELECT *, @time(usuario_creacion_fecha) AS created, @time(respuesta_fecha) AS answered,
        @time(fecha_resol_alcal_adjunto) AS resolved
    FROM survey_answers
), flags AS (
    SELECT row_no,
        ind_resol_alcal_adjunto = 'A' AND resolved IS NULL AS "consistencia flag_without_date",
        resolved IS NOT NULL AND ind_resol_alcal_adjunto IS DISTINCT FROM 'A' AS "consistencia date_without_flag",
        created IS NULL AS "oportunidad creation_unreadable",
        answered < created AS "oportunidad answer_before_creation",
        resolved < created AS "oportunidad resolution_before_creation",
        year(created) NOT BETWEEN ano_estadistica AND ano_aplicacion AS "oportunidad creation_outside_window",
        year(resolved) NOT BETWEEN ano_estadistica AND ano_aplicacion AS "oportunidad resolution_outside_window"
    FROM dated
)
SELECT *, rule NOT LIKE '%window' AS scored FROM $_broken_rules
