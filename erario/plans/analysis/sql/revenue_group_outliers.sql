WITH lines AS (SELECT row_no, rubro, monto_pim, monto_recaudado FROM $_municipal WHERE rubro IS NOT NULL),
scored AS (
    SELECT row_no, measure, rubro, amount,
        CASE WHEN min(amount) OVER w < max(amount) OVER w
            THEN (amount - avg(amount) OVER w) / stddev_samp(amount) OVER w END AS z_score,
        4 * quantile_cont(amount, 0.75) OVER w - 3 * quantile_cont(amount, 0.25) OVER w AS upper_fence
    FROM (UNPIVOT lines ON monto_pim, monto_recaudado INTO NAME measure VALUE amount)
    WINDOW w AS (PARTITION BY rubro, measure)
)
SELECT *, (abs(z_score) > 3) IS TRUE AS by_z, round(amount - upper_fence, 6) > 0 AS by_iqr
FROM scored WHERE by_z OR by_iqr
