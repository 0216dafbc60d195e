WITH lines AS $_municipal,
distinct_lines AS (SELECT * EXCLUDE (row_no, archivo_origen), min(row_no) AS first_no FROM lines GROUP BY ALL),
judged AS (
    SELECT *, CASE
        WHEN row_no NOT IN (SELECT first_no FROM distinct_lines) THEN 'copy'
        WHEN row_no > min(row_no) OVER (PARTITION BY ano_doc, mes_doc, sec_ejec, fuente_financiamiento, rubro,
            generica, subgenerica, sector, pliego, tipo_recurso, subgenerica_det, especifica, especifica_det)
            THEN 'conflict'
        WHEN row_no > min(row_no) OVER (PARTITION BY ano_doc, mes_doc, sec_ejec, fuente_financiamiento, rubro,
            generica, subgenerica) THEN 'finer_line'
        ELSE 'kept' END AS outcome
    FROM lines
)
SELECT ano_doc, outcome, count(*) AS row_count, count(DISTINCT sec_ejec) AS units,
    @cents(monto_recaudado) AS total_recaudado
FROM judged GROUP BY ano_doc, outcome
