-- Every line of each data file's newest download, split into fields, beside its file's header.
WITH files AS (
    SELECT resource_id, nombre_fuente, archivo_salida AS archivo_origen, anio AS file_year, contenido,
        if(nombre_fuente = 'registry', ';', ',') AS separator
    FROM source_downloads JOIN resource_catalog USING (resource_id)
    WHERE contenido IS NOT NULL AND if(nombre_fuente = 'survey', tipo_recurso = 'data', formato = 'csv')
    QUALIFY fecha_descarga = max(fecha_descarga) OVER (PARTITION BY resource_id)
), texts AS (
    SELECT * EXCLUDE (contenido), regexp_split_to_array(coalesce(
        regexp_replace(try(decode(contenido)), '^\x{FEFF}', ''),
        array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(contenido), '..')], '')),
        '\r?\n') AS all_lines
    FROM files
), lines AS (
    SELECT * EXCLUDE (all_lines), unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS line_no FROM texts
), split AS (
    SELECT *, [if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field) FOR field IN
        if(separator = ';', regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1))] AS fields
    FROM lines
), names AS (
    SELECT resource_id, nombre_fuente, [lower(@strip(name)) FOR name IN fields] AS names FROM split WHERE line_no = 1
), headers AS (
    SELECT resource_id, [if(nombre_fuente = 'registry' AND name LIKE '%a%' AND regexp_matches(name, '[ñã]'),
        'anio', name) FOR name IN names] AS header
    FROM names
)
SELECT * EXCLUDE (fields), [nullif(field, '') FOR field IN fields] AS fields,
    list_contains(header, MAP {'revenue': 'ano_doc', 'registry': 'anio', 'survey': 'pregunta_id'}[nombre_fuente])
        AS accepted
FROM split JOIN headers USING (resource_id)
