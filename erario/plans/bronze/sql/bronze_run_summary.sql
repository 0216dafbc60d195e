WITH expected AS (SELECT * FROM resource_catalog, (SELECT DISTINCT fecha_descarga FROM source_downloads))
SELECT fecha_descarga, nombre_fuente, count(*) AS total_recursos, count(contenido) AS recursos_ok,
    count(*) - count(contenido) AS recursos_error, coalesce(sum(octet_length(contenido)), 0)::BIGINT AS tamanio_bytes,
    coalesce(list(resource_id ORDER BY resource_id) FILTER (contenido IS NULL), []) AS failed_resource_ids
FROM expected LEFT JOIN source_downloads USING (fecha_descarga, resource_id)
GROUP BY fecha_descarga, nombre_fuente
