WITH changes AS (
    SELECT resource_id, fecha_descarga, sha256(contenido) AS checksum FROM source_downloads WHERE contenido IS NOT NULL
    QUALIFY contenido IS DISTINCT FROM lag(contenido) OVER (PARTITION BY resource_id ORDER BY fecha_descarga)
)
SELECT resource_id, count(*) AS attempts, count(*) - count(contenido) AS failures, count(checksum) AS versions,
    arg_max(checksum, fecha_descarga) AS checksum_sha256,
    max(fecha_descarga) FILTER (checksum IS NOT NULL) AS last_changed,
    arg_max(contenido IS NULL, fecha_descarga) AS failing
FROM source_downloads LEFT JOIN changes USING (resource_id, fecha_descarga) GROUP BY resource_id
