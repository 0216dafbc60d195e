SELECT * EXCLUDE (raised, dropped_by),
    if(monto_pim > 0, round_even(1e4 * round(monto_recaudado * 400) / round(monto_pim * 400), 0) / 100, 0)
        AS tasa_ejecucion
FROM $_audited_lines
WHERE dropped_by IS NULL
