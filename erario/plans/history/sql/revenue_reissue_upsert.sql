WITH versions AS (
    SELECT * FROM $_municipal UNION ALL BY NAME SELECT * FROM revenue_reissues WHERE nivel_gobierno = 'M'
), compared AS (
    SELECT *, [monto_pia, monto_pim, monto_recaudado] AS amounts,
        arg_min([monto_pia, monto_pim, monto_recaudado], row_no) OVER k AS first_amounts
    FROM versions
    WINDOW k AS (PARTITION BY ano_doc, mes_doc, sec_ejec, fuente_financiamiento, rubro, generica, subgenerica)
    QUALIFY row_number() OVER (k ORDER BY fecha_descarga DESC NULLS LAST, reissue_no DESC, row_no) = 1
)
SELECT ano_doc, mes_doc, sec_ejec, fuente_financiamiento, rubro, generica, subgenerica,
    monto_pia, monto_pim, monto_recaudado, reissue_no, fecha_descarga,
    CASE WHEN reissue_no IS NULL THEN 'untouched' WHEN first_amounts IS NULL THEN 'inserted'
        WHEN first_amounts IS DISTINCT FROM amounts THEN 'restated' ELSE 'confirmed' END AS status
FROM compared
