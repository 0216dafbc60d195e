WITH scope AS $_municipal,
settings(setting, last_year) AS (VALUES ('standard', 2026), ('finer', 2030)),
corrected AS (
    SELECT * FROM $_imputed_lines JOIN (
        SELECT row_no, [sector, pliego, tipo_recurso, subgenerica_det, especifica, especifica_det] AS codes
        FROM scope) USING (row_no)
), survivors AS (
    SELECT * FROM settings, corrected
    QUALIFY row_no = min(row_no) OVER (PARTITION BY setting, if(setting = 'finer', codes, NULL),
        ano_doc, mes_doc, sec_ejec, fuente_financiamiento, rubro, generica, subgenerica)
), stages AS (
    SELECT 'raw' AS stage, * FROM settings, revenue_lines
    UNION ALL BY NAME SELECT 'scope' AS stage, * FROM settings, scope
    UNION ALL BY NAME SELECT 'filled' AS stage, * FROM settings, $_filled_lines
    UNION ALL BY NAME SELECT 'corrected' AS stage, * FROM settings, corrected
    UNION ALL BY NAME SELECT 'deduplicated' AS stage, * FROM survivors
    UNION ALL BY NAME
    SELECT unnest(['silver', 'gold']) AS stage, * FROM survivors WHERE ano_doc BETWEEN 2012 AND last_year
)
SELECT setting, stage, ano_doc, count(*) AS row_count,
    coalesce(sum(COLUMNS('^monto_(.*)')), 0) AS "total_\1"
FROM stages GROUP BY setting, stage, ano_doc
