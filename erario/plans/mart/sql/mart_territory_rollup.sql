WITH named AS (
    SELECT * REPLACE (coalesce(departamento, 'No Especificado') AS departamento,
        coalesce(provincia, 'No Especificado') AS provincia, coalesce(distrito, 'No Especificado') AS distrito)
    FROM $_located_lines
), places AS (
    SELECT CASE WHEN distrito IS NOT NULL THEN 'distrito' WHEN provincia IS NOT NULL THEN 'provincia'
            WHEN departamento IS NOT NULL THEN 'departamento' ELSE 'total' END AS level,
        departamento, provincia, distrito, count(*) AS fact_count, count(DISTINCT sec_ejec) AS units,
        sum(monto_pia) AS total_pia, sum(monto_pim) AS total_pim, sum(monto_recaudado) AS total_recaudado
    FROM named GROUP BY ROLLUP (departamento, provincia, distrito) HAVING count(*) > 0
)
SELECT *, 100 * total_recaudado / nullif(total_pim, 0) AS execution_rate,
    100 * total_recaudado / nullif((SELECT sum(monto_recaudado) FROM named), 0) AS share_percent
FROM places
