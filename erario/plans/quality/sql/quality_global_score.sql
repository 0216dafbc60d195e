SELECT dataset, round(100 - avg(percent), 9) AS score,
    CASE WHEN score >= 90 THEN 'ALTA' WHEN score >= 75 THEN 'MEDIA' ELSE 'BAJA' END AS grade,
    sum(problems)::BIGINT AS total_problems, avg(problems) AS mean_problems, median(problems) AS median_problems,
    stddev_samp(problems) AS stddev_problems, min(problems) AS min_problems, max(problems) AS max_problems
FROM $_scorecards GROUP BY dataset
