WITH dropped(row_no, rule) AS (
    SELECT row_no, CASE WHEN sec_ejec IS NULL THEN 'SEC_EJEC_null' WHEN ano_doc IS NULL THEN 'ANO_DOC_null' END
    FROM $_municipal
    UNION ALL
    SELECT row_no, dropped_by FROM $_audited_lines
)
SELECT row_no, rule, dimension FROM dropped JOIN $revenue_audit_log USING (rule)
