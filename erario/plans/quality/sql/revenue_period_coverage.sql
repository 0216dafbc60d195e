WITH years AS (
    SELECT ano_doc::INT AS ano_doc, count(row_no) AS row_count, count(DISTINCT mes_doc) AS months
    FROM $_municipal FULL JOIN range(2012, 2027) expected(ano_doc) USING (ano_doc)
    GROUP BY ALL
)
SELECT *, row_count = 0 AS missing, ano_doc NOT BETWEEN 2012 AND 2026 AS out_of_range,
    row_count > 0 AND months < 12 AS incomplete,
    row_count > 0 AND row_count < avg(nullif(row_count, 0)) OVER () / 2 AS low_volume
FROM years WHERE ano_doc IS NOT NULL
