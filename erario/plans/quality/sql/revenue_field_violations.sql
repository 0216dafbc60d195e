WITH flags AS (
    SELECT row_no,
        nivel_gobierno_nombre IS DISTINCT FROM 'GOBIERNOS LOCALES' AS "consistencia inconsist_nivel",
        (ano_doc = try_cast(regexp_extract(archivo_origen, '\d{4}') AS INT)) IS NOT TRUE
            AS "consistencia inconsist_anio",
        length(ubigeo) IS DISTINCT FROM 6 AS "integridad ubigeo_invalido",
        regexp_full_match(@pad(departamento_ejecutora, 2), '0[1-9]|1\d|2[0-5]') IS NOT TRUE
            AS "integridad dpto_invalido",
        ano_doc NOT BETWEEN 2012 AND 2026 AS "integridad anio_invalido",
        mes_doc NOT BETWEEN 1 AND 12 AS "integridad mes_invalido",
        sec_ejec IS NULL AS "integridad sec_ejec_vacio",
        ano_doc NOT BETWEEN 2012 AND 2026 AS "oportunidad anios_fuera",
        regexp_full_match(rubro, '\d\d?') IS NOT TRUE AS "validez rubro_invalido",
        regexp_full_match(fuente_financiamiento, '[1-5]') IS NOT TRUE AS "validez fuente_invalida",
        monto_pia + monto_pim + monto_recaudado IS NULL AS "validez montos_no_numericos"
    FROM $_keyed_lines
)
SELECT * FROM $_broken_rules
UNION ALL
SELECT row_no, 'nivel_invalido', 'validez' FROM revenue_lines WHERE coalesce(nivel_gobierno, '') NOT IN ('E', 'R', 'M')
