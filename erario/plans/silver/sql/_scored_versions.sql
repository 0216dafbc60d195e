-- The enclosing statement's `counts` of rows and `issues`, with each version's loss, score and grade.
SELECT *, CASE WHEN score >= 90 THEN 'BUENO' WHEN score >= 70 THEN 'REGULAR' ELSE 'BAJO' END AS grade
FROM (
    SELECT version, row_count, @percent2(base - row_count, base) AS loss_percent,
        counts.* EXCLUDE (version, row_count, issues),
        greatest(0, @percent2(row_count - issues, row_count)) AS score
    FROM counts, (SELECT row_count AS base FROM counts WHERE version = 'Original'))
