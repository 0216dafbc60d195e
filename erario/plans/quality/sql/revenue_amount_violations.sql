WITH flags AS (
    SELECT row_no,
        monto_pia < 0 AS "exactitud pia_negativos",
        monto_pim < 0 AS "exactitud pim_negativos",
        monto_recaudado < 0 AS "exactitud recaudado_negativos",
        monto_pia > 0 AND monto_pim < monto_pia AS "exactitud pim_menor_pia",
        monto_pim > 0 AND monto_recaudado > 2 * monto_pim AS "exactitud recaudado_mayor_2xpim",
        monto_pia = 0 AS "razonabilidad pia_cero",
        round(monto_pim - quantile_cont(monto_pim, 0.99) OVER (), 6) > 0 AS "razonabilidad pim_extremo",
        round(monto_recaudado - quantile_cont(monto_recaudado, 0.99) OVER (), 6) > 0
            AS "razonabilidad recaudado_extremo",
        monto_pim > 0 AND (monto_recaudado < 0 OR round(monto_recaudado - 1.5 * monto_pim, 6) > 0)
            AS "razonabilidad ejecucion_invalida"
    FROM $_municipal
)
SELECT row_no, rule, dimension, if(rule LIKE '%negativos', 'ALTA', 'MEDIA') AS severity,
    monto_pia, monto_pim, monto_recaudado
FROM $_broken_rules JOIN revenue_lines USING (row_no)
