-- The histogram of each measure in the enclosing statement's `kept` values.
WITH ranges AS (
    SELECT measure, min(value) AS low, max(value) AS high, if(low = high, 1, max(bins)) AS bins,
        avg(value) AS mean
    FROM kept GROUP BY measure
), edges AS (
    SELECT measure, bin::INT AS bin, low + (high - low) * (bin - 1) / bins AS lower_edge,
        low + (high - low) * bin / bins AS upper_edge, bin = bins AS is_last, mean
    FROM ranges, range(1, 51) numbers(bin) WHERE bin <= bins
)
SELECT e.measure, bin, lower_edge, upper_edge, count(value) AS row_count, mean
FROM edges e LEFT JOIN kept k ON k.measure = e.measure
    AND value + abs(value) * 1e-14 >= lower_edge
    AND (value + abs(value) * 1e-14 < upper_edge OR is_last)
GROUP BY ALL
