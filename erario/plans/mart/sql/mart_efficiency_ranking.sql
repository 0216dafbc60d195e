WITH units AS (
    SELECT ano_doc, sec_ejec, first(ejecutora_nombre ORDER BY row_no) AS ejecutora_nombre,
        sum(monto_pim) AS total_pim, sum(monto_recaudado) AS total_recaudado,
        100 * total_recaudado / total_pim AS execution_rate
    FROM $revenue_silver_repair WHERE sec_ejec IS NOT NULL GROUP BY ano_doc, sec_ejec HAVING total_pim > 0
)
SELECT ano_doc, side,
    (row_number() OVER (PARTITION BY ano_doc, side ORDER BY sign * round(execution_rate, 6), sec_ejec))::INT AS rank,
    units.* EXCLUDE (ano_doc)
FROM units, (VALUES ('best', -1), ('worst', 1)) sides(side, sign)
QUALIFY rank <= 10
