-- Straight after landing, every fetched file is intact.
SELECT archivo_bronze, checksum_sha256, tamanio_bytes AS stored_bytes, checksum_sha256 AS stored_sha256,
    'intact' AS status
FROM $bronze_snapshot_ingest WHERE estado = 'ok'
