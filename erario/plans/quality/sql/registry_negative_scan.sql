SELECT column_name, count(*) AS negative_cells, min(value) AS minimum, min(row_no) AS first_row_no, is_head_count
FROM $_negative_indicators GROUP BY ALL
