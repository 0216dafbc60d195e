-- Municipal lines with their geo key.
SELECT *,
    @pad(departamento_ejecutora, 2) || @pad(provincia_ejecutora, 2) || @pad(distrito_ejecutora, 2) AS ubigeo
FROM $_municipal
