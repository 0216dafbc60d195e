WITH firsts AS (
    SELECT * FROM $_located_lines WHERE sec_ejec IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY sec_ejec)
)
SELECT (row_number() OVER (ORDER BY firsts.sec_ejec))::INT AS id_entidad, sec_ejec::VARCHAR AS sec_ejec,
    coalesce(try_cast(regexp_extract(@strip(ejecutora), '^(\d{1,9})(\.0)?$', 1) AS INT), 0) AS ejecutora,
    coalesce(@strip(ejecutora_nombre), 'No Especificado') AS ejecutora_nombre,
    coalesce(@strip(nivel_gobierno), 'No Especificado') AS nivel_gobierno,
    coalesce(@strip(nivel_gobierno_nombre), 'No Especificado') AS nivel_gobierno_nombre,
    coalesce(@strip(departamento_ejecutora_nombre), 'No Especificado') AS departamento_ejecutora_nombre,
    coalesce(@strip(provincia_ejecutora_nombre), 'No Especificado') AS provincia_ejecutora_nombre,
    coalesce(@strip(distrito_ejecutora_nombre), 'No Especificado') AS distrito_ejecutora_nombre,
    coalesce(tipomuni, 0)::DOUBLE AS tipomuni
FROM firsts
UNION ALL SELECT -1, '0000', NULL, 'No Especificado', NULL, 'No Especificado', NULL, NULL, NULL, NULL
