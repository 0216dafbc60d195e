WITH versions AS (
    SELECT 'Original' AS version, * FROM $_keyed_registry
    UNION ALL BY NAME SELECT 'Simple' AS version, * FROM $registry_silver_simple
    UNION ALL BY NAME SELECT 'Intermedio' AS version, * FROM $registry_silver_repair
    UNION ALL BY NAME SELECT 'Avanzado' AS version, * FROM $registry_silver_audited
), counts AS (
    SELECT version, count(row_no) AS row_count,
        4 * row_count - count(ubigeo) - count(departamento) - count(provincia) - count(distrito) AS critical_nulls,
        row_count - count(DISTINCT [ubigeo]) FILTER (row_no IS NOT NULL) AS duplicates,
        row_count - count(*) FILTER (regexp_full_match(ubigeo, '\d{6}')) AS invalid_ubigeo,
        row_count - count(*) FILTER (tipomuni BETWEEN 1 AND 5) AS invalid_tipomuni,
        critical_nulls + duplicates + invalid_ubigeo + invalid_tipomuni AS issues
    FROM (SELECT unnest(['Original', 'Simple', 'Intermedio', 'Avanzado']) AS version)
    LEFT JOIN versions USING (version) GROUP BY version
)
SELECT * FROM $_scored_versions
