SELECT resource_id, line_no,
    @whole(cell['anio'], INT) AS anio,
    cell['idmunici'] AS idmunici,
    @whole(cell['ccdd'], INT) AS ccdd,
    @whole(cell['ccpp'], INT) AS ccpp,
    @whole(cell['ccdi'], INT) AS ccdi,
    cell['ubigeo'] AS ubigeo,
    cell['departamento'] AS departamento,
    cell['provincia'] AS provincia,
    cell['distrito'] AS distrito,
    @whole(cell['tipomuni'], INT) AS tipomuni,
    @number(cell['p01_t']) AS p01_t,
    @number(cell['p01_m']) AS p01_m,
    @number(cell['p01_h']) AS p01_h
FROM $_file_rows WHERE nombre_fuente = 'registry'
