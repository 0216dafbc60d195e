SELECT (row_number() OVER (ORDER BY ubigeo))::INT AS id_ubicacion, ubigeo,
    coalesce(departamento, 'No Especificado') AS departamento,
    coalesce(provincia, 'No Especificado') AS provincia,
    coalesce(distrito, 'No Especificado') AS distrito
FROM (SELECT DISTINCT ubigeo, departamento, provincia, distrito FROM $_located_lines)
UNION ALL SELECT -1, '000000', 'No Especificado', 'No Especificado', 'No Especificado'
