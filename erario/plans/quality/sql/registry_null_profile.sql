WITH counts AS (
    SELECT column_name, count(*) FILTER (cell IS NULL OR @strip(cell) = '') AS missing_count,
        100 * missing_count / count(*) AS percent
    FROM $_registry_cells GROUP BY column_name
)
SELECT column_name, (row_number() OVER (ORDER BY missing_count DESC, position))::INT AS rank, missing_count, percent,
    CASE WHEN percent > 10 THEN 'ALTA' WHEN percent > 5 THEN 'MEDIA' ELSE 'BAJA' END AS severity
FROM counts JOIN $_registry_columns USING (column_name)
WHERE missing_count > 0 QUALIFY rank <= 20
