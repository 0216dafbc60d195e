WITH logs AS (
    SELECT 'revenue' AS dataset, * FROM $revenue_audit_log
    UNION ALL SELECT 'registry', * FROM $registry_audit_log
    UNION ALL SELECT 'survey', * FROM $survey_audit_log
), sizes(dataset, initial_rows, final_rows) AS (
    SELECT 'revenue', (SELECT count(*) FROM $_municipal), count(*) FROM $revenue_silver_audited
    UNION ALL SELECT 'registry', (SELECT count(*) FROM municipal_registry), count(*) FROM $registry_silver_audited
    UNION ALL SELECT 'survey', (SELECT count(*) FROM survey_answers), count(*) FROM $survey_silver_audited
)
SELECT dataset, dimension, count(*) AS rules_fired, sum(affected_rows)::BIGINT AS affected_rows,
    sum(if(action LIKE 'drop%', affected_rows, 0))::BIGINT AS dropped_rows, initial_rows, final_rows,
    @percent(initial_rows - final_rows, initial_rows) AS loss_percent
FROM logs JOIN sizes USING (dataset)
GROUP BY dataset, dimension, initial_rows, final_rows
