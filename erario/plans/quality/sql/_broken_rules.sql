-- One row for each true cell of the enclosing statement's `flags`, whose columns are named "dimension rule".
SELECT row_no, split_part(name, ' ', 2) AS rule, split_part(name, ' ', 1) AS dimension
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (row_no)) INTO NAME name VALUE broken)
WHERE broken
