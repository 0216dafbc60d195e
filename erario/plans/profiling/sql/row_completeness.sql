WITH nulls(dataset, in_row, in_key) AS (
    SELECT 'revenue', @null_cells(),
        fuente_financiamiento || rubro || generica || subgenerica || ano_doc || mes_doc || sec_ejec IS NULL
    FROM $_municipal
    UNION ALL
    SELECT 'registry', count(*) - count(cell), bool_or(cell IS NULL AND NOT regexp_matches(column_name, '^p\d'))
    FROM $_registry_cells GROUP BY row_no
    UNION ALL
    SELECT 'survey', @null_cells(), sec_ejec + ano_aplicacion + pregunta_id IS NULL
    FROM survey_answers
), widths(dataset, column_count) AS (
    SELECT 'revenue', count(*)::INT - 1 FROM (DESCRIBE revenue_lines)
    UNION ALL SELECT 'registry', count(*)::INT - 1 FROM (DESCRIBE municipal_registry)
    UNION ALL SELECT 'survey', count(*)::INT - 1 FROM (DESCRIBE survey_answers)
)
SELECT dataset, count(in_row) AS total_rows, column_count, count(*) FILTER (in_row > 0) AS rows_with_null,
    count(*) FILTER (in_key) AS rows_with_null_key, coalesce(sum(in_row), 0)::BIGINT AS null_cells,
    coalesce(max(in_row), 0)::INT AS max_nulls_in_row
FROM widths LEFT JOIN nulls USING (dataset) GROUP BY dataset, column_count
