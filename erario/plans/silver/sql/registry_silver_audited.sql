SELECT * EXCLUDE (dropped_by) FROM $_audited_registry WHERE dropped_by IS NULL
