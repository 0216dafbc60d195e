WITH lines AS (SELECT *, @null_cells() AS nulls FROM $revenue_silver_repair),
answers AS (SELECT *, @null_cells() AS nulls FROM $survey_silver_repair),
counts AS (
    SELECT 'revenue' AS dataset, count(*) AS total_rows,
        count(*) - count(DISTINCT (ano_doc, mes_doc, sec_ejec, fuente_financiamiento, rubro, generica, subgenerica))
            AS extra_keys,
        coalesce(sum(nulls), 0)::BIGINT AS null_cells,
        count(*) FILTER (monto_pia < 0) + count(*) FILTER (monto_pim < 0) + count(*) FILTER (monto_recaudado < 0)
            AS negative_values,
        count(*) FILTER (length(ubigeo) <> 6) AS bad_ubigeo,
        count(DISTINCT ubigeo[1:2]) FILTER (NOT regexp_matches(ubigeo, '^(0[1-9]|1\d|2[0-5])'))
            AS unknown_departments,
        count(*) FILTER (outlier_monto_pim + outlier_monto_recaudado > 0) AS outliers
    FROM lines
    UNION ALL BY NAME
    SELECT 'registry' AS dataset, count(*) AS total_rows, count(*) - count(DISTINCT [ubigeo]) AS extra_keys,
        4 * count(*) - count(ubigeo) - count(departamento) - count(provincia) - count(distrito) AS null_cells,
        count(*) FILTER (regexp_full_match(ubigeo, '\d{6}') IS NOT TRUE) AS bad_ubigeo,
        count(*) FILTER ((tipomuni BETWEEN 1 AND 5) IS NOT TRUE) AS bad_type
    FROM $registry_silver_repair
    UNION ALL BY NAME
    SELECT 'survey' AS dataset, count(*) AS total_rows,
        count(*) - count(DISTINCT (sec_ejec, ano_aplicacion, pregunta_id)) AS extra_keys,
        coalesce(sum(nulls), 0)::BIGINT AS null_cells,
        count(*) FILTER (respuesta_decimal < 0) + count(*) FILTER (respuesta_entero < 0) AS negative_values,
        count(*) FILTER (outlier_respuesta_decimal = 1) AS outliers
    FROM answers
)
SELECT dataset, check_name, total_rows, violations, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (dataset, total_rows)) INTO NAME check_name VALUE violations)
