WITH firsts AS (
    SELECT fuente_financiamiento, fuente_financiamiento_nombre, rubro, rubro_nombre, generica, generica_nombre,
        subgenerica, subgenerica_nombre
    FROM $_conformed_lines
    QUALIFY row_no = min(row_no) OVER (PARTITION BY fuente_financiamiento, rubro, generica, subgenerica)
)
SELECT (row_number() OVER (ORDER BY fuente_financiamiento, rubro, generica, subgenerica))::INT AS id_financiera, *
FROM firsts
UNION ALL
SELECT -1, NULL, 'No Especificado', NULL, 'No Especificado', NULL, 'No Especificado', NULL, 'No Especificado'
