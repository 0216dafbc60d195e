SELECT column_name, (row_number() OVER ())::INT AS position,
    MAP {'INTEGER': 'int', 'BIGINT': 'bigint', 'DOUBLE': 'double', 'VARCHAR': 'string'}[column_type] AS data_type,
    NOT regexp_matches(column_name, '^p\d') AS required,
    regexp_matches(column_name, '_(t|[nclv]?[mh])$') AS is_head_count
FROM (DESCRIBE municipal_registry) WHERE column_name <> 'row_no'
