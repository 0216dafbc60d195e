WITH counts AS (SELECT count(CASE WHEN COLUMNS(* EXCLUDE (row_no)) THEN 1 END) AS "\0" FROM $_registry_flags)
SELECT split_part(name, ' ', 2) AS rule, split_part(name, ' ', 1) AS dimension, problems
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME name VALUE problems)
