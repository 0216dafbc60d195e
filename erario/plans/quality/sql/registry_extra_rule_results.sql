WITH keyed AS (
    SELECT *, @strip(ubigeo) AS bare_key, @strip(idmunici) AS bare_id FROM municipal_registry
), copies AS (SELECT * EXCLUDE (row_no), count(*) AS n FROM municipal_registry GROUP BY ALL),
results(rule, dimension, unit, problems) AS (
    SELECT 'any_null', 'completitud', 'rows', count(*)
        FROM (SELECT @null_cells() AS nulls FROM municipal_registry) WHERE nulls > 0
    UNION ALL SELECT 'codes_unreadable', 'exactitud', 'rows', count(*) FROM keyed
        WHERE @number(bare_key) + @number(bare_id) + ccdd + ccpp + ccdi IS NULL
    UNION ALL SELECT 'ubigeo_idmunici', 'consistencia', 'rows', count(*) FROM keyed
        WHERE (@pad(ubigeo, 6) = @pad(idmunici, 6)) IS NOT TRUE
    UNION ALL SELECT 'departamento_codes', 'consistencia', 'names', count(departamento)
        FROM (SELECT departamento FROM keyed GROUP BY ALL HAVING count(DISTINCT ccdd) > 1)
    UNION ALL SELECT 'provincia_codes', 'consistencia', 'names', count(provincia)
        FROM (SELECT provincia FROM keyed GROUP BY ALL HAVING count(DISTINCT ccpp) > 1)
    UNION ALL SELECT 'identity_null', 'integridad', 'rows', count(*) FROM keyed
        WHERE idmunici || anio || ccdd || ccpp || ccdi || ubigeo || departamento || provincia
            || distrito || tipomuni IS NULL
    UNION ALL SELECT 'idmunici_positive', 'integridad', 'rows', count(*) FROM keyed
        WHERE @number(bare_id) <= 0
    UNION ALL SELECT 'total_mismatch', 'razonabilidad', 'rows', count(DISTINCT row_no)
        FROM $registry_total_mismatches
    UNION ALL SELECT 'negative_head_count', 'razonabilidad', 'rows', count(DISTINCT row_no)
        FROM $_negative_indicators WHERE is_head_count
    UNION ALL SELECT 'type_unknown', 'razonabilidad', 'rows', count(*) FROM keyed
        WHERE (tipomuni BETWEEN 1 AND 5) IS NOT TRUE
    UNION ALL SELECT 'year_future', 'oportunidad', 'rows', count(*) FROM keyed WHERE anio > 2022
    UNION ALL SELECT 'year_stale', 'oportunidad', 'rows', count(*) FROM keyed WHERE anio < 2022
    UNION ALL SELECT 'row_repeat', 'unicidad', 'rows', coalesce(sum(n), 0)::BIGINT FROM copies
        WHERE n > 1
    UNION ALL SELECT 'code_width', 'validez', 'rows', count(*) FROM $_keyed_registry
        WHERE (regexp_full_match(padded || '|' || padded_id, '\d{6}\|\d{6}')
            AND ccdd BETWEEN 0 AND 99 AND ccpp BETWEEN 0 AND 99 AND ccdi BETWEEN 0 AND 99) IS NOT TRUE
)
SELECT * FROM results
