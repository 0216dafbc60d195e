WITH amounts AS (
    SELECT row_no, raw.sec_ejec, raw.ano_doc,
        unnest(['monto_pia', 'monto_pim', 'monto_recaudado']) AS measure,
        unnest([raw.monto_pia, raw.monto_pim, raw.monto_recaudado]) AS reported,
        unnest([silver.monto_pia, silver.monto_pim, silver.monto_recaudado]) AS repaired
    FROM revenue_lines AS raw JOIN $revenue_silver_repair AS silver USING (row_no)
)
SELECT *, if(reported IS NULL, 'missing', 'negative') AS reason FROM amounts WHERE reported IS NULL OR reported < 0
