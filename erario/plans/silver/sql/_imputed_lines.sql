-- The enclosing statement's `scope` with its nulls filled and then its negative amounts replaced.
WITH filled AS $_filled_lines,
medians AS (
    SELECT rubro, sec_ejec,
        median(monto_pia) FILTER (monto_pia >= 0) AS pia,
        median(monto_pim) FILTER (monto_pim >= 0) AS pim,
        median(monto_recaudado) FILTER (monto_recaudado >= 0) AS collected
    FROM filled GROUP BY ALL
)
SELECT filled.* EXCLUDE (sector, pliego, tipo_recurso, subgenerica_det, especifica, especifica_det) REPLACE (
    if(monto_pia < 0, coalesce(pia, 0), monto_pia) AS monto_pia,
    if(monto_pim < 0, coalesce(pim, 0), monto_pim) AS monto_pim,
    if(monto_recaudado < 0, coalesce(collected, 0), monto_recaudado) AS monto_recaudado,
    'GOBIERNOS LOCALES' AS nivel_gobierno_nombre,
    upper(@strip(departamento_ejecutora_nombre)) AS departamento_ejecutora_nombre,
    upper(@strip(provincia_ejecutora_nombre)) AS provincia_ejecutora_nombre,
    upper(@strip(distrito_ejecutora_nombre)) AS distrito_ejecutora_nombre,
    upper(@strip(rubro_nombre)) AS rubro_nombre)
FROM filled LEFT JOIN medians USING (rubro, sec_ejec)
