SELECT 'fecha_descarga=' || strftime(fecha_descarga, '%Y-%m-%d_%H%M%S') AS snapshot_id,
    coalesce('anio=' || ano_doc, 'sin_anio') AS categoria, count(*) AS row_count,
    count(DISTINCT reissue_no) AS deliveries,
    3 * count(*) - count(monto_pia) - count(monto_pim) - count(monto_recaudado) AS null_amounts,
    @cents(monto_recaudado) AS total_recaudado
FROM revenue_reissues GROUP BY 1, 2
