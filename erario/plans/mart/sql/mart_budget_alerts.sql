WITH units AS (
    SELECT sec_ejec, ano_doc, count(*) AS fact_count, sum(monto_pim) AS total_pim,
        sum(monto_recaudado) AS total_recaudado, 100 * total_recaudado / nullif(total_pim, 0) AS execution_rate
    FROM $revenue_silver_repair WHERE sec_ejec IS NOT NULL GROUP BY sec_ejec, ano_doc
)
SELECT sec_ejec, ano_doc,
    CASE WHEN round(execution_rate, 10) > 150 THEN 'over_collected'
        WHEN round(execution_rate, 10) < 50 THEN 'under_collected'
        WHEN total_pim = 0 AND total_recaudado > 0 THEN 'unbudgeted' END AS alert,
    * EXCLUDE (sec_ejec, ano_doc)
FROM units WHERE alert IS NOT NULL
