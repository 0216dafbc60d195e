SELECT row_no, column_name, try_cast(cell AS DOUBLE) AS value, is_head_count
FROM $_registry_cells JOIN $_registry_columns USING (column_name)
WHERE data_type <> 'string' AND NOT required AND value < 0
