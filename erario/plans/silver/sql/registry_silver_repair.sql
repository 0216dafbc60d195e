WITH raw AS $_keyed_registry,
repaired AS (
    SELECT * REPLACE (
        if(regexp_full_match(padded, '\d{6}'), padded, composed) AS ubigeo,
        coalesce(departamento,
            (SELECT departamento FROM raw GROUP BY 1 ORDER BY count(departamento) DESC, 1 LIMIT 1)) AS departamento,
        coalesce(provincia,
            (SELECT provincia FROM raw GROUP BY 1 ORDER BY count(provincia) DESC, 1 LIMIT 1)) AS provincia,
        coalesce(distrito,
            (SELECT distrito FROM raw GROUP BY 1 ORDER BY count(distrito) DESC, 1 LIMIT 1)) AS distrito,
        if(tipomuni BETWEEN 1 AND 5, tipomuni, (SELECT tipomuni FROM raw WHERE tipomuni BETWEEN 1 AND 5
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS tipomuni)
    FROM raw
), firsts AS (SELECT * FROM repaired QUALIFY row_no = min(row_no) OVER (PARTITION BY ubigeo))
SELECT row_no, anio, idmunici, ccdd, ccpp, ccdi, ubigeo, upper(@strip(departamento)) AS departamento,
    upper(@strip(provincia)) AS provincia, upper(@strip(distrito)) AS distrito, tipomuni
FROM firsts
WHERE ccdd BETWEEN 1 AND 25 AND anio = 2022
