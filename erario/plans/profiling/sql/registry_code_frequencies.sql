WITH codes AS (
    SELECT anio::VARCHAR AS anio, tipomuni::VARCHAR AS tipomuni, ccdd::VARCHAR AS ccdd,
        length(ubigeo)::VARCHAR AS ubigeo_length
    FROM municipal_registry
), catalogues(field, pattern) AS (VALUES
    ('anio', '2022'), ('tipomuni', '[1-5]'), ('ccdd', '[1-9]|1\d|2[0-5]'), ('ubigeo_length', '6'))
SELECT * FROM $_frequencies
