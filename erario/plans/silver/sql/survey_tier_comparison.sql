WITH stacked AS (
    SELECT 'Original' AS version, * FROM survey_answers
    UNION ALL SELECT 'Simple', * FROM $survey_silver_simple
    UNION ALL SELECT 'Intermedio', * EXCLUDE (outlier_respuesta_decimal) FROM $survey_silver_repair
    UNION ALL SELECT 'Avanzado', * FROM $survey_silver_audited
), versions AS (SELECT *, @null_cells() AS nulls FROM stacked),
counts AS (
    SELECT version, count(row_no) AS row_count, coalesce(sum(nulls), 0)::BIGINT AS null_cells,
        row_count - count(DISTINCT (sec_ejec, ano_aplicacion, pregunta_id)) FILTER (row_no IS NOT NULL) AS duplicates,
        count(*) FILTER (respuesta_decimal < 0) AS negative_decimal,
        count(*) FILTER (respuesta_entero < 0) AS negative_entero,
        count(*) FILTER (ano_aplicacion NOT BETWEEN 2010 AND 2026) AS invalid_years,
        null_cells + duplicates + negative_decimal + negative_entero + invalid_years AS issues
    FROM (SELECT unnest(['Original', 'Simple', 'Intermedio', 'Avanzado']) AS version)
    LEFT JOIN versions USING (version) GROUP BY version
)
SELECT * FROM $_scored_versions
