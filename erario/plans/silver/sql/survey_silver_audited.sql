SELECT * EXCLUDE (dropped_by) FROM $_audited_answers WHERE dropped_by IS NULL
