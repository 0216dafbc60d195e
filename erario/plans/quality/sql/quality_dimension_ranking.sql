WITH cards AS (
    SELECT *, sum(problems) OVER (PARTITION BY dataset) AS all_problems
    FROM $_scorecards JOIN $_dimensions USING (dimension)
)
SELECT dataset, side, (row_number() OVER (PARTITION BY dataset, side ORDER BY sign * percent, place))::INT AS rank,
    dimension, percent, greatest(0, round(100 - percent, 2)) AS score, @percent(problems, all_problems) AS share_percent
FROM cards, (VALUES ('worst', -1), ('best', 1)) sides(side, sign)
QUALIFY rank <= 3
