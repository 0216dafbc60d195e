WITH sound AS (
    SELECT row_no IN (SELECT row_no FROM $_registry_cells GROUP BY row_no HAVING count(cell) = count(*)) AS completitud,
        anio = 2022 AND tipomuni IN (1, 2) AND composed IS NOT NULL
            AND regexp_full_match(@strip(ubigeo), '-?\d+(\.\d+)?')
            AND regexp_full_match(@strip(idmunici), '-?\d+(\.\d+)?') AS exactitud,
        padded = composed AND padded = padded_id AS consistencia,
        count(*) OVER (PARTITION BY ubigeo) = 1 AND ccdd BETWEEN 1 AND 25
            AND idmunici || composed || ubigeo || departamento || provincia || distrito || anio || tipomuni IS NOT NULL
            AS integridad,
        row_no NOT IN (SELECT row_no FROM $registry_total_mismatches
            UNION SELECT row_no FROM $_negative_indicators WHERE is_head_count) AS razonabilidad,
        anio = 2022 AS oportunidad,
        count(*) OVER (PARTITION BY ubigeo) = 1 AS unicidad,
        regexp_full_match(padded, '\d{6}') AND regexp_full_match(padded_id, '\d{6}') AND ccdd BETWEEN 0 AND 99
            AND ccpp BETWEEN 0 AND 99 AND ccdi BETWEEN 0 AND 99 AND tipomuni IN (1, 2) AS validez
    FROM $_keyed_registry
), counts AS (SELECT count(*) AS n, count(CASE WHEN COLUMNS(*) THEN NULL ELSE 1 END) AS "\0" FROM sound)
SELECT dimension, problems, @percent(problems, n) AS percent,
    CASE WHEN percent <= 1 THEN 'Baja' WHEN percent <= 5 THEN 'Media' WHEN percent <= 20 THEN 'Alta'
        ELSE 'Crítica' END AS severity
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n)) INTO NAME dimension VALUE problems)
