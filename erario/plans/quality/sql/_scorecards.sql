-- The three datasets' problems by dimension, with their percentages to two decimals.
SELECT dataset, dimension, problems, @percent2(problems, n) AS percent
FROM (
    SELECT 'revenue' AS dataset, dimension, problems, total_rows AS n FROM $revenue_quality_scorecard
    UNION ALL SELECT 'survey', dimension, problems, total_rows FROM $survey_quality_scorecard
    UNION ALL
    SELECT 'registry', dimension, problems, (SELECT count(*) FROM municipal_registry) FROM $registry_distinct_scorecard)
