-- The values of the enclosing statement's `codes`, counted and matched with its `catalogues`.
SELECT field, value, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY field) AS percent,
    regexp_full_match(value, pattern) AS valid
FROM (UNPIVOT codes ON COLUMNS(*) INTO NAME field VALUE value) JOIN catalogues USING (field)
GROUP BY field, value, pattern
