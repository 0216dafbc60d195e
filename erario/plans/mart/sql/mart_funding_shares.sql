WITH headings AS (
    SELECT ano_doc, fuente_financiamiento, rubro, count(*) AS fact_count, sum(monto_pim) AS total_pim,
        sum(monto_recaudado) AS total_recaudado
    FROM $_conformed_lines GROUP BY ALL
)
SELECT *, 100 * total_recaudado / nullif(sum(total_recaudado) OVER y, 0) AS share_of_year,
    100 * total_recaudado / nullif(sum(total_recaudado) OVER s, 0) AS share_of_source,
    100 * sum(total_recaudado) OVER s / nullif(sum(total_recaudado) OVER y, 0) AS source_share_of_year
FROM headings WINDOW y AS (PARTITION BY ano_doc), s AS (PARTITION BY ano_doc, fuente_financiamiento)
