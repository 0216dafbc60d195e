WITH dropped(row_no, rule) AS (
    SELECT row_no, CASE WHEN sec_ejec IS NULL THEN 'SEC_EJEC_null'
        WHEN ano_aplicacion IS NULL THEN 'ANO_APLICACION_null' WHEN pregunta_id IS NULL THEN 'PREGUNTA_ID_null' END
    FROM survey_answers
    UNION ALL
    SELECT row_no, dropped_by FROM $_audited_answers
)
SELECT row_no, rule, dimension FROM dropped JOIN $survey_audit_log USING (rule)
