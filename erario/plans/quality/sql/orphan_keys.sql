WITH lines AS $_keyed_lines,
keys(link, opposite, key_value, row_no) AS (
    SELECT 'revenue_to_registry', 'registry_to_revenue', ubigeo, row_no FROM lines
    UNION ALL SELECT 'registry_to_revenue', 'revenue_to_registry', padded, row_no FROM $_keyed_registry
    UNION ALL SELECT 'revenue_to_survey', 'survey_to_revenue', sec_ejec::VARCHAR, row_no FROM lines
    UNION ALL SELECT 'survey_to_revenue', 'revenue_to_survey', sec_ejec::VARCHAR, row_no FROM survey_answers
)
SELECT k.link, k.key_value, count(*) AS row_count, min(k.row_no) AS first_row_no
FROM keys k ANTI JOIN keys other ON other.link = k.opposite AND other.key_value = k.key_value
WHERE k.key_value IS NOT NULL GROUP BY ALL
