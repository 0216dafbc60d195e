WITH current_lines AS (
    SELECT * FROM revenue_reissues WHERE nivel_gobierno = 'M' AND sec_ejec IS NOT NULL AND ano_doc BETWEEN 2012 AND 2026
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ano_doc, mes_doc, sec_ejec, fuente_financiamiento, rubro, generica, subgenerica
        ORDER BY fecha_descarga DESC, reissue_no DESC)
)
SELECT sec_ejec, ano_doc, count(*) AS line_count, @cents(monto_pim) AS total_pim,
    @cents(monto_recaudado) AS total_recaudado, max(fecha_descarga) AS last_descarga
FROM current_lines GROUP BY sec_ejec, ano_doc
