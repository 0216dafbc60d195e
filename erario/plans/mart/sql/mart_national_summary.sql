SELECT coalesce(ano_doc::VARCHAR, 'TOTAL') AS period, count(*) AS fact_count, count(DISTINCT sec_ejec) AS units,
    count(DISTINCT ubigeo) AS places, sum(monto_pia) AS total_pia, sum(monto_pim) AS total_pim,
    sum(monto_recaudado) AS total_recaudado, 100 * total_recaudado / nullif(total_pim, 0) AS execution_rate
FROM $revenue_silver_repair
GROUP BY ROLLUP (ano_doc) HAVING count(*) > 0
