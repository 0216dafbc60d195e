SELECT download_id, resource_id, 'fecha_descarga=' || strftime(fecha_descarga, '%Y-%m-%d_%H%M%S') AS snapshot_id,
    nombre_fuente, nombre_recurso, categoria, tipo_recurso, formato, anio, url,
    concat_ws('/', nombre_fuente, snapshot_id, categoria, archivo_salida) AS archivo_bronze,
    if(contenido IS NULL, 'error', 'ok') AS estado, codigo_http, mensaje,
    octet_length(contenido) AS tamanio_bytes, sha256(contenido) AS checksum_sha256
FROM source_downloads JOIN resource_catalog USING (resource_id)
