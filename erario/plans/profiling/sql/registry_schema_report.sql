SELECT column_name, position, data_type, required, true AS present, count(cell) AS non_null_count, is_head_count
FROM $_registry_columns LEFT JOIN $_registry_cells USING (column_name) GROUP BY ALL
