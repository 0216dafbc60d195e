WITH files AS (
    SELECT file_year AS anio, header FROM $_file_lines WHERE nombre_fuente = 'revenue' AND accepted AND line_no = 1
), declared AS (
    SELECT column_name FROM (DESCRIBE revenue_lines) WHERE column_name NOT IN ('row_no', 'archivo_origen')
), positions AS (
    SELECT anio, column_name, column_name IN (SELECT * FROM declared) AS expected,
        list_position(header, column_name) AS position
    FROM files, (SELECT * FROM declared UNION SELECT unnest(header) FROM files)
)
SELECT anio, column_name, expected, count(*) AS files, count(position) AS files_with,
    min(position) AS min_position, max(position) AS max_position,
    CASE count(position) WHEN 0 THEN 'absent' WHEN count(*) THEN 'present' ELSE 'partial' END AS status
FROM positions GROUP BY anio, column_name, expected
