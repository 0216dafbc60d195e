WITH keyed AS (
    SELECT DISTINCT *,
        @pad(departamento_ejecutora, 2) || @pad(provincia_ejecutora, 2) || @pad(distrito_ejecutora, 2) AS geo_key
    FROM revenue_reissues
)
SELECT reissue_no, fecha_descarga, sec_ejec, geo_key AS ubigeo, monto_pia, monto_pim, monto_recaudado,
    CASE WHEN nivel_gobierno IS DISTINCT FROM 'M' THEN 'out_of_scope'
        WHEN sec_ejec + monto_pia + monto_pim + monto_recaudado IS NULL THEN 'missing_field'
        WHEN (ano_doc BETWEEN 2012 AND 2026 AND mes_doc BETWEEN 1 AND 12) IS NOT TRUE THEN 'bad_period'
        WHEN least(monto_pia, monto_pim, monto_recaudado) < 0 THEN 'negative_amount'
        WHEN regexp_full_match(fuente_financiamiento, '[1-5]') IS NOT TRUE THEN 'bad_source'
        WHEN NOT EXISTS (SELECT 1 FROM $_keyed_registry WHERE padded = geo_key) THEN 'unknown_place'
        ELSE 'accepted' END AS outcome
FROM keyed
