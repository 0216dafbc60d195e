WITH lines AS $revenue_silver_repair,
left_side(join_name, key) AS (
    SELECT 'registry', ubigeo FROM lines UNION ALL SELECT 'survey', sec_ejec || '/' || ano_doc FROM lines
), right_side(join_name, key) AS (
    SELECT 'registry', ubigeo FROM $registry_silver_repair
    UNION SELECT 'survey', sec_ejec || '/' || ano_aplicacion FROM $survey_silver_repair
), counts AS (
    SELECT j.join_name, count(l.join_name) AS left_rows, count(r.key) AS matched_rows,
        left_rows - matched_rows AS unmatched_rows, count(DISTINCT l.key) AS left_keys,
        (SELECT count(key) FROM right_side WHERE right_side.join_name = j.join_name) AS right_keys,
        count(DISTINCT r.key) AS shared_keys
    FROM (VALUES ('registry'), ('survey')) j(join_name)
    LEFT JOIN left_side l ON l.join_name = j.join_name
    LEFT JOIN right_side r ON r.join_name = l.join_name AND r.key = l.key
    GROUP BY j.join_name
)
SELECT *, @percent(matched_rows, left_rows) AS match_percent FROM counts
