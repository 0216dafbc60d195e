-- One row per non-null amount, execution rate and numeric answer.
WITH lines AS (
    SELECT monto_pia, monto_pim, monto_recaudado,
        CASE WHEN monto_pim > 0 THEN monto_recaudado / monto_pim * 100 END AS tasa_ejecucion
    FROM $_municipal
)
SELECT * FROM (UNPIVOT lines ON COLUMNS(*) INTO NAME measure VALUE value)
UNION ALL SELECT * FROM $_answers
