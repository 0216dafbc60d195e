WITH RECURSIVE amounts AS (
    SELECT rubro, monto_recaudado AS amount FROM $_municipal WHERE rubro IS NOT NULL AND amount IS NOT NULL
), passes AS (
    SELECT rubro, 0 AS cuts, 4 * quantile_cont(amount, 0.75) - 3 * quantile_cont(amount, 0.25) AS fence,
        count(*) AS n, max(amount) AS top, @cents(amount) AS money
    FROM amounts GROUP BY rubro
    UNION ALL
    SELECT rubro, cuts + 1, 4 * quantile_cont(amount, 0.75) - 3 * quantile_cont(amount, 0.25),
        count(*), max(amount), @cents(amount)
    FROM passes JOIN amounts USING (rubro)
    WHERE top > fence + 1e-6 AND amount <= fence + 1e-6 GROUP BY rubro, cuts
)
SELECT rubro, max(cuts) AS rounds, max(n) AS rows_in, min(n) AS rows_kept, arg_min(fence, cuts) AS first_fence,
    arg_max(fence, cuts) AS final_fence, min(top) AS max_kept,
    (arg_min(money, cuts) - arg_max(money, cuts))::DECIMAL(38, 2) AS removed_recaudado
FROM passes GROUP BY rubro
