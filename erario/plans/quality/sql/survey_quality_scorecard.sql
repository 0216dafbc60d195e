WITH cells AS (SELECT unnest([UNPACK(COLUMNS(*)::VARCHAR)]) AS cell FROM survey_answers),
copies AS (SELECT * EXCLUDE (row_no), count(*) AS n FROM survey_answers GROUP BY ALL),
found(dimension, n) AS (
    SELECT dimension, 0 FROM $_dimensions
    UNION ALL SELECT dimension, 1 FROM $survey_value_violations WHERE scored
    UNION ALL SELECT dimension, 1 FROM $survey_date_violations WHERE scored
    UNION ALL SELECT 'completitud', 1 FROM cells WHERE cell IS NULL OR @strip(cell) = ''
    UNION ALL SELECT 'unicidad', n FROM copies WHERE n > 1
), sums AS (
    SELECT dimension, (SELECT count(*) FROM survey_answers) AS total_rows, sum(n)::BIGINT AS problems
    FROM found GROUP BY dimension
)
SELECT *, @percent(problems, total_rows) AS percent FROM sums
