WITH families AS (
    SELECT row_no, column_name[:-3] AS family,
        max(cell::DOUBLE) FILTER (column_name[-1] = 't') AS total,
        max(cell::DOUBLE) FILTER (column_name[-1] = 'm') AS women,
        max(cell::DOUBLE) FILTER (column_name[-1] = 'h') AS men
    FROM $_registry_cells WHERE regexp_matches(column_name, '_[tmh]$') GROUP BY ALL HAVING count(*) = 3
)
SELECT row_no, family, ubigeo, total, women, men,
    coalesce(total, 0) - (coalesce(women, 0) + coalesce(men, 0)) AS difference
FROM families JOIN municipal_registry USING (row_no)
WHERE round(abs(difference), 9) > 0.01
