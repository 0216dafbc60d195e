-- Each line with a unit and a year as the strict cleaning leaves it, and the rule that drops it, if any.
WITH scope AS (SELECT * FROM $_keyed_lines WHERE sec_ejec IS NOT NULL AND ano_doc IS NOT NULL),
keyed AS (
    SELECT * REPLACE (
            greatest(monto_pim, monto_pia) AS monto_pim,
            upper(@strip(ejecutora_nombre)) AS ejecutora_nombre),
        round(monto_pia - monto_pim, 6) > 0 AS raised,
        CASE WHEN ubigeo IS NULL OR length(ubigeo) <> 6 THEN 'UBIGEO_invalido'
            WHEN NOT regexp_matches(ubigeo, '^(0[1-9]|1\d|2[0-5])') THEN 'departamento_fuera_rango'
        END AS dropped_by
    FROM $_imputed_lines
), by_budget AS (
    SELECT keyed.* REPLACE (coalesce(dropped_by,
        CASE WHEN round(monto_pim - q[2] - 3 * (q[2] - q[1]), 6) > 0 THEN 'MONTO_PIM_outlier' END) AS dropped_by)
    FROM keyed, (SELECT quantile_cont(monto_pim, [0.25, 0.75]) AS q FROM keyed WHERE dropped_by IS NULL)
), by_collection AS (
    SELECT by_budget.* REPLACE (coalesce(dropped_by,
        CASE WHEN round(monto_recaudado - q[2] - 3 * (q[2] - q[1]), 6) > 0 THEN 'MONTO_RECAUDADO_outlier'
            WHEN ano_doc NOT BETWEEN 2012 AND 2026 THEN 'anio_fuera_rango'
            WHEN mes_doc NOT BETWEEN 1 AND 12 THEN 'mes_invalido' END) AS dropped_by)
    FROM by_budget,
        (SELECT quantile_cont(monto_recaudado, [0.25, 0.75]) AS q FROM by_budget WHERE dropped_by IS NULL)
), distinct_lines AS (
    SELECT * EXCLUDE (row_no, archivo_origen, raised), min(row_no) AS first_no FROM by_collection GROUP BY ALL
)
SELECT * REPLACE (coalesce(dropped_by,
    CASE WHEN row_no NOT IN (SELECT first_no FROM distinct_lines) THEN 'duplicados_exactos'
        WHEN row_no > min(row_no) OVER (PARTITION BY dropped_by, ano_doc, mes_doc, sec_ejec,
            fuente_financiamiento, rubro, generica, subgenerica) THEN 'duplicados_clave_negocio'
        WHEN coalesce(fuente_financiamiento, '') NOT IN ('1', '2', '3', '4', '5')
            THEN 'fuente_financiamiento_invalida' END) AS dropped_by)
FROM by_collection
