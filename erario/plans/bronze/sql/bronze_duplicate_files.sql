SELECT sha256(contenido) AS checksum_sha256, octet_length(contenido) AS tamanio_bytes, count(*) AS copies,
    count(DISTINCT resource_id) AS resources, count(DISTINCT fecha_descarga) AS runs,
    first(download_id ORDER BY fecha_descarga, download_id) AS first_download_id,
    octet_length(contenido) * (count(*) - 1) AS redundant_bytes
FROM source_downloads WHERE contenido IS NOT NULL GROUP BY contenido HAVING count(*) > 1
