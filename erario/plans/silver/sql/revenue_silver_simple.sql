WITH distinct_lines AS (
    SELECT * EXCLUDE (row_no, archivo_origen), min(row_no) AS first_no FROM $_municipal GROUP BY ALL
)
SELECT * REPLACE (upper(@strip(departamento_ejecutora_nombre)) AS departamento_ejecutora_nombre)
FROM $_keyed_lines
WHERE row_no IN (SELECT first_no FROM distinct_lines)
    AND ejecutora_nombre || departamento_ejecutora_nombre || rubro_nombre IS NOT NULL
    AND monto_pia >= 0 AND monto_pim >= 0 AND monto_recaudado >= 0
