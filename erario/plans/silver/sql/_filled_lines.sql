-- The enclosing statement's `scope` with its null amounts and unit names filled.
SELECT * REPLACE (
    coalesce(monto_pia, median(monto_pia) FILTER (rubro || ano_doc IS NOT NULL) OVER w, 0) AS monto_pia,
    coalesce(monto_pim, median(monto_pim) FILTER (rubro || ano_doc IS NOT NULL) OVER w, 0) AS monto_pim,
    coalesce(monto_recaudado, 0) AS monto_recaudado,
    coalesce(ejecutora_nombre, 'EJECUTORA_' || sec_ejec) AS ejecutora_nombre)
FROM scope WINDOW w AS (PARTITION BY rubro, ano_doc)
