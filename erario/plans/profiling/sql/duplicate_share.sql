WITH lines AS $_municipal,
sizes(dataset, basis, n) AS (
    SELECT 'revenue', 'row', n FROM (SELECT * EXCLUDE (row_no, archivo_origen), count(*) AS n FROM lines GROUP BY ALL)
    UNION ALL SELECT 'revenue', 'key', count(*) FROM lines
    GROUP BY ano_doc, mes_doc, sec_ejec, fuente_financiamiento, rubro, generica, subgenerica
    UNION ALL SELECT 'registry', 'row', n
    FROM (SELECT * EXCLUDE (row_no), count(*) AS n FROM municipal_registry GROUP BY ALL)
    UNION ALL SELECT 'registry', 'key', count(*) FROM municipal_registry GROUP BY ubigeo
    UNION ALL SELECT 'survey', 'row', n FROM (SELECT * EXCLUDE (row_no), count(*) AS n FROM survey_answers GROUP BY ALL)
    UNION ALL SELECT 'survey', 'key', count(*) FROM survey_answers GROUP BY sec_ejec, ano_aplicacion, pregunta_id
    UNION ALL SELECT *, 0 FROM unnest(['revenue', 'registry', 'survey']) d, unnest(['row', 'key']) b
)
SELECT dataset, basis, sum(n)::BIGINT AS total_rows, count(*) FILTER (n = 1) AS unique_rows,
    total_rows - unique_rows AS duplicated_rows, total_rows - count(*) FILTER (n > 0) AS extra_rows,
    max(n) AS largest_group, @percent(duplicated_rows, total_rows) AS duplicated_percent
FROM sizes GROUP BY dataset, basis
