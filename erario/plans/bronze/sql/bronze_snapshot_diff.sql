WITH slots AS (
    SELECT * FROM (SELECT DISTINCT fecha_descarga FROM source_downloads),
        (SELECT DISTINCT resource_id FROM source_downloads)
), pairs AS (
    SELECT fecha_descarga, resource_id, lag(fecha_descarga) OVER w AS previous_descarga,
        lag(contenido) OVER w AS older, contenido AS newer
    FROM slots LEFT JOIN source_downloads USING (fecha_descarga, resource_id)
    WINDOW w AS (PARTITION BY resource_id ORDER BY fecha_descarga)
)
SELECT fecha_descarga, resource_id, previous_descarga,
    CASE WHEN older IS NULL THEN 'added' WHEN newer IS NULL THEN 'removed' WHEN older = newer THEN 'unchanged'
        ELSE 'changed' END AS status,
    sha256(older) AS old_checksum, sha256(newer) AS new_checksum,
    coalesce(octet_length(newer), 0) - coalesce(octet_length(older), 0) AS bytes_change
FROM pairs WHERE previous_descarga IS NOT NULL AND coalesce(older, newer) IS NOT NULL
