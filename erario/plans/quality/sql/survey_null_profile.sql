WITH cells AS (
    SELECT * FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM survey_answers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
), counts AS (
    SELECT column_name, count(row_no) AS n, n - count(cell) AS null_count,
        count(*) FILTER (@strip(cell) = '') AS blank_count
    FROM (DESCRIBE survey_answers) LEFT JOIN cells USING (column_name)
    WHERE column_name <> 'row_no' GROUP BY column_name
)
SELECT column_name, null_count, blank_count, @percent(null_count + blank_count, n) AS percent,
    CASE WHEN percent > 10 THEN 'ALTA' WHEN percent > 5 THEN 'MEDIA' ELSE 'BAJA' END AS severity
FROM counts
