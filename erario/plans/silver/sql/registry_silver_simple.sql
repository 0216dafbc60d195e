WITH firsts AS (
    SELECT * FROM $_keyed_registry
    WHERE padded || departamento || provincia || distrito IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY padded)
)
SELECT row_no, anio, idmunici, ccdd, ccpp, ccdi, padded AS ubigeo, upper(@strip(departamento)) AS departamento,
    upper(@strip(provincia)) AS provincia, upper(@strip(distrito)) AS distrito, tipomuni
FROM firsts
WHERE regexp_full_match(padded, '\d{6}') AND tipomuni BETWEEN 1 AND 5
