-- Each fully named registry row as the strict cleaning leaves it, and the rule that drops it, if any.
WITH named AS (SELECT * FROM $_keyed_registry WHERE departamento || provincia || distrito IS NOT NULL),
indicators AS (
    SELECT row_no, to_json(struct_pack(*COLUMNS('^p\d')))::VARCHAR AS indicators FROM municipal_registry
), corrected AS (
    SELECT row_no, anio, idmunici, ccdd, ccpp, ccdi, composed AS ubigeo,
        upper(@strip(departamento)) AS departamento, upper(@strip(provincia)) AS provincia,
        upper(@strip(distrito)) AS distrito,
        if(tipomuni BETWEEN 1 AND 5, tipomuni, (SELECT tipomuni FROM named WHERE tipomuni BETWEEN 1 AND 5
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS tipomuni,
        CASE WHEN ccdd NOT BETWEEN 1 AND 25 THEN 'ccdd_fuera_rango'
            WHEN idmunici IS NULL THEN 'idmunici_nulo'
            WHEN anio IS DISTINCT FROM 2022 THEN 'anio_diferente_2022' END AS dropped_by
    FROM named
)
SELECT corrected.* REPLACE (coalesce(dropped_by,
    CASE WHEN row_no > min(row_no) OVER (PARTITION BY anio, idmunici, ccdd, ccpp, ccdi, departamento,
            provincia, distrito, tipomuni, indicators) THEN 'duplicados_exactos'
        WHEN row_no > min(row_no) OVER (PARTITION BY dropped_by, ubigeo) THEN 'duplicados_ubigeo'
        WHEN regexp_full_match(ubigeo, '\d{6}') IS NOT TRUE THEN 'Ubigeo_formato_invalido' END) AS dropped_by)
FROM corrected JOIN indicators USING (row_no)
