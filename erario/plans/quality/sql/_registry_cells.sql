SELECT * FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM municipal_registry)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
