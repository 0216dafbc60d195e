WITH lines AS (SELECT count(*) AS n FROM $revenue_silver_repair)
SELECT 'bronze' AS layer, 'revenue' AS table_name, count(*) AS row_count FROM revenue_lines
UNION ALL SELECT 'bronze', 'registry', count(*) FROM municipal_registry
UNION ALL SELECT 'bronze', 'survey', count(*) FROM survey_answers
UNION ALL SELECT 'silver', 'revenue', n FROM lines
UNION ALL SELECT 'silver', 'registry', count(*) FROM $registry_silver_repair
UNION ALL SELECT 'silver', 'survey', count(*) FROM $survey_silver_repair
UNION ALL SELECT 'gold', 'municipalidades', n FROM lines
UNION ALL SELECT 'mart', table_name, row_count FROM $mart_database_load
