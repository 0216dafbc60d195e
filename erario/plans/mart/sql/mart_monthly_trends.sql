WITH months AS (
    SELECT ano_doc, mes_doc, sum(monto_recaudado) AS total_recaudado
    FROM $revenue_silver_repair WHERE mes_doc BETWEEN 1 AND 12 GROUP BY ALL
)
SELECT m.*, sum(m.total_recaudado) OVER (PARTITION BY m.ano_doc ORDER BY m.mes_doc) AS year_to_date,
    100 * m.total_recaudado / nullif(sum(m.total_recaudado) OVER (PARTITION BY m.ano_doc), 0) AS share_of_year,
    p.total_recaudado AS prior_recaudado,
    100 * (m.total_recaudado - p.total_recaudado) / nullif(p.total_recaudado, 0) AS change_percent
FROM months m LEFT JOIN months p ON p.ano_doc = m.ano_doc - 1 AND p.mes_doc = m.mes_doc
