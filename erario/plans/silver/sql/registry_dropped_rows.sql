WITH dropped(row_no, rule) AS (
    SELECT row_no, CASE WHEN departamento IS NULL THEN 'Departamento_null'
        WHEN provincia IS NULL THEN 'Provincia_null' WHEN distrito IS NULL THEN 'Distrito_null' END
    FROM municipal_registry
    UNION ALL
    SELECT row_no, dropped_by FROM $_audited_registry
)
SELECT row_no, rule, dimension FROM dropped JOIN $registry_audit_log USING (rule)
