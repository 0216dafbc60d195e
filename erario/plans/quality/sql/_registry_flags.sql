-- Whether each registry row breaks each scored rule, in columns named "dimension rule".
WITH blanked AS (
    SELECT * REPLACE (
        CASE WHEN @strip(ubigeo) <> '' THEN ubigeo END AS ubigeo,
        CASE WHEN @strip(idmunici) <> '' THEN idmunici END AS idmunici,
        CASE WHEN @strip(departamento) <> '' THEN departamento END AS departamento,
        CASE WHEN @strip(provincia) <> '' THEN provincia END AS provincia,
        CASE WHEN @strip(distrito) <> '' THEN distrito END AS distrito)
    FROM $_keyed_registry
)
SELECT row_no, length(padded) IS DISTINCT FROM 6 AS "exactitud ubigeo_length",
    regexp_full_match(padded, '\d{6}') IS NOT TRUE AS "exactitud ubigeo_digits",
    (ccdd BETWEEN 1 AND 25) IS NOT TRUE AS "exactitud ccdd_range",
    (ccpp BETWEEN 1 AND 99) IS NOT TRUE AS "exactitud ccpp_range",
    (ccdi BETWEEN 1 AND 99) IS NOT TRUE AS "exactitud ccdi_range",
    (tipomuni IN (1, 2)) IS NOT TRUE AS "exactitud type_range",
    anio IS DISTINCT FROM 2022 AS "exactitud year_value",
    (padded = composed) IS NOT TRUE AS "consistencia ubigeo_codes",
    tipomuni IS DISTINCT FROM if(ccdi = 1, 1, 2) AS "consistencia type_district",
    regexp_full_match(padded_id, '\d{6}') IS NOT TRUE AS "integridad idmunici_digits",
    count(*) OVER (PARTITION BY padded_id) > 1 AS "integridad idmunici_repeat",
    count(*) OVER (PARTITION BY padded) > 1 AS "integridad ubigeo_repeat",
    NOT (ccdd BETWEEN 1 AND 25 AND ccpp BETWEEN 1 AND 99 AND ccdi BETWEEN 1 AND 99) AS "razonabilidad code_range",
    row_no IN (SELECT row_no FROM $_negative_indicators) AS "razonabilidad negative_indicator",
    anio IS DISTINCT FROM 2022 AS "oportunidad year_period",
    count(*) OVER (PARTITION BY anio, idmunici, ubigeo, tipomuni, departamento, provincia, distrito) > 1
        AS "unicidad identity_repeat",
    count(*) OVER (PARTITION BY padded) > 1 AS "unicidad key_repeat",
    regexp_full_match(@strip(departamento) || @strip(provincia) || @strip(distrito),
        '[A-ZÁÉÍÓÚÜÑ0-9 .º°()/-]+') IS NOT TRUE AS "validez name_format",
    (tipomuni IN (1, 2)) IS NOT TRUE AS "validez type_catalogue"
FROM blanked
