-- The facts may be numbered in any order; this is one of them.
SELECT row_no, row_number() OVER (ORDER BY row_no) AS id_fact_presupuesto,
    if(dated, dense_rank() OVER (PARTITION BY dated ORDER BY ano_doc, mes_doc), -1)::INT AS id_tiempo,
    (dense_rank() OVER (ORDER BY ubigeo))::INT AS id_ubicacion,
    if(sec_ejec IS NULL, -1, dense_rank() OVER (ORDER BY sec_ejec NULLS LAST))::INT AS id_entidad,
    (dense_rank() OVER (ORDER BY fuente_financiamiento, rubro, generica, subgenerica))::INT AS id_financiera,
    round(monto_pia::DECIMAL(38, 5), 2) AS monto_pia,
    round(monto_pim::DECIMAL(38, 5), 2) AS monto_pim,
    round(monto_recaudado::DECIMAL(38, 5), 2) AS monto_recaudado,
    tasa_ejecucion
FROM (SELECT *, (mes_doc BETWEEN 1 AND 12) IS TRUE AS dated FROM $_conformed_lines)
