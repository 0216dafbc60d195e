SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS minimum, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS maximum
FROM $_registry_columns
LEFT JOIN (SELECT column_name, try_cast(cell AS DOUBLE) AS value FROM $_registry_cells) USING (column_name)
WHERE data_type <> 'string'
GROUP BY column_name
