WITH scope AS $_municipal,
survivors AS (
    SELECT * REPLACE (
        coalesce(@pad(departamento_ejecutora, 2), '00') AS departamento_ejecutora,
        coalesce(@pad(provincia_ejecutora, 2), '00') AS provincia_ejecutora,
        coalesce(@pad(distrito_ejecutora, 2), '00') AS distrito_ejecutora)
    FROM $_imputed_lines
    QUALIFY row_no = min(row_no) OVER (
        PARTITION BY ano_doc, mes_doc, sec_ejec, fuente_financiamiento, rubro, generica, subgenerica)
), quartiles AS (
    SELECT quantile_cont(monto_pim, [0.25, 0.75]) AS pim,
        quantile_cont(monto_recaudado, [0.25, 0.75]) AS collected
    FROM survivors
)
SELECT survivors.*,
    departamento_ejecutora || provincia_ejecutora || distrito_ejecutora AS ubigeo,
    if(monto_pim > 0, round_even(1e4 * round(monto_recaudado * 400) / round(monto_pim * 400), 0) / 100, 0)
        AS tasa_ejecucion,
    (round(monto_pim - pim[2] - 6 * (pim[2] - pim[1]), 6) > 0)::INT AS outlier_monto_pim,
    (round(monto_recaudado - collected[2] - 6 * (collected[2] - collected[1]), 6) > 0)::INT
        AS outlier_monto_recaudado
FROM survivors, quartiles
WHERE ano_doc BETWEEN 2012 AND 2026
