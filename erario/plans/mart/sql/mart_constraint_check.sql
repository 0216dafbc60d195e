WITH delivery AS (
    SELECT *, row_number() OVER (PARTITION BY reissue_no) AS copy_no,
        @pad(departamento_ejecutora, 2) || @pad(provincia_ejecutora, 2) || @pad(distrito_ejecutora, 2) AS geo_key
    FROM revenue_reissues
), flags AS (
    SELECT reissue_no, copy_no > 1 AS primary_key,
        ano_doc IS NULL OR mes_doc IS NULL OR sec_ejec IS NULL AS not_null,
        ano_doc + mes_doc IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM revenue_lines l WHERE l.ano_doc = d.ano_doc AND l.mes_doc = d.mes_doc) AS fk_tiempo,
        sec_ejec IS NOT NULL AND NOT EXISTS (SELECT 1 FROM revenue_lines l WHERE l.sec_ejec = d.sec_ejec) AS fk_entidad,
        fuente_financiamiento || rubro || generica || subgenerica IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM revenue_lines l WHERE l.fuente_financiamiento = d.fuente_financiamiento
                AND l.rubro = d.rubro AND l.generica = d.generica AND l.subgenerica = d.subgenerica) AS fk_financiera,
        geo_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM $_keyed_registry WHERE padded = geo_key) AS fk_ubicacion,
        greatest(length(ejecutora_nombre), length(fuente_financiamiento_nombre), length(rubro_nombre),
                length(generica_nombre), length(subgenerica_nombre)) > 255
            OR greatest(length(nivel_gobierno_nombre), length(departamento_ejecutora_nombre),
                length(provincia_ejecutora_nombre), length(distrito_ejecutora_nombre)) > 150 AS max_length,
        mes_doc NOT BETWEEN 0 AND 12 AS chk_mes,
        monto_pia < 0 AS chk_monto_pia, monto_pim < 0 AS chk_monto_pim, monto_recaudado < 0 AS chk_monto_recaudado
    FROM delivery d
    UNION ALL SELECT NULL, false, false, false, false, false, false, false, false, false, false, false
)
SELECT constraint_name, count(*) FILTER (broken) AS violations, violations = 0 AS passed,
    min(reissue_no) FILTER (broken) AS first_reissue_no
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (reissue_no)) INTO NAME constraint_name VALUE broken)
GROUP BY constraint_name
