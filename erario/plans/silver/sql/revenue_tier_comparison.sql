WITH versions AS (
    SELECT 'Original' AS version, * FROM $_municipal
    UNION ALL BY NAME SELECT 'Simple' AS version, * FROM $revenue_silver_simple
    UNION ALL BY NAME SELECT 'Intermedio' AS version, * FROM $revenue_silver_repair
    UNION ALL BY NAME SELECT 'Avanzado' AS version, * FROM $revenue_silver_audited
), counts AS (
    SELECT version, count(row_no) AS row_count,
        7 * row_count - count(nivel_gobierno) - count(ejecutora_nombre) - count(departamento_ejecutora_nombre)
            - count(rubro_nombre) - count(monto_pia) - count(monto_pim) - count(monto_recaudado) AS critical_nulls,
        row_count - count(DISTINCT (ano_doc, mes_doc, sec_ejec, fuente_financiamiento, rubro, generica, subgenerica))
            FILTER (row_no IS NOT NULL) AS duplicates,
        count(*) FILTER (monto_pia < 0) AS negative_pia,
        count(*) FILTER (monto_pim < 0) AS negative_pim,
        count(*) FILTER (monto_recaudado < 0) AS negative_recaudado,
        critical_nulls + duplicates + negative_pia + negative_pim + negative_recaudado AS issues
    FROM (SELECT unnest(['Original', 'Simple', 'Intermedio', 'Avanzado']) AS version)
    LEFT JOIN versions USING (version) GROUP BY version
)
SELECT * FROM $_scored_versions
