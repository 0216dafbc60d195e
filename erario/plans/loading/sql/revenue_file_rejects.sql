WITH lines AS (SELECT * FROM $_file_lines WHERE nombre_fuente = 'revenue'),
cells AS (
    SELECT resource_id, line_no, column_name, archivo_origen, cell[column_name] AS raw_value
    FROM $_file_rows, unnest(['ano_doc', 'mes_doc', 'sec_ejec', 'monto_pia', 'monto_pim', 'monto_recaudado'])
        numbers(column_name)
    WHERE nombre_fuente = 'revenue'
)
SELECT resource_id, line_no, '*' AS column_name, archivo_origen, if(accepted, 'field_count', 'no_header') AS reason,
    line AS raw_value
FROM lines WHERE if(accepted, line <> '' AND len(fields) <> len(header), line_no = 1)
UNION ALL
SELECT resource_id, line_no, column_name, archivo_origen, 'bad_number', raw_value FROM cells
WHERE raw_value IS NOT NULL AND CASE WHEN column_name LIKE 'monto%' THEN @number(raw_value) IS NULL
    WHEN column_name = 'sec_ejec' THEN @whole(raw_value, BIGINT) IS NULL ELSE @whole(raw_value, INT) IS NULL END
