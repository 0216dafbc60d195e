SELECT CASE WHEN grouping(anio) = 1 THEN 'total' WHEN grouping(semestre) = 1 THEN 'anio'
        WHEN grouping(trimestre) = 1 THEN 'semestre' ELSE 'trimestre' END AS level,
    anio, semestre, trimestre, count(*) AS fact_count,
    sum(monto_pia) AS total_pia, sum(monto_pim) AS total_pim,
    sum(monto_recaudado) AS total_recaudado,
    100 * total_recaudado::DOUBLE / nullif(total_pim::DOUBLE, 0) AS execution_rate
FROM $mart_full_refresh JOIN $mart_dim_time USING (id_tiempo)
GROUP BY ROLLUP (anio, semestre, trimestre)
HAVING count(*) > 0
