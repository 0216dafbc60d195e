-- The readable lines, each with its cells in a map by header.
SELECT resource_id, line_no, nombre_fuente, archivo_origen,
    map_from_entries([(name, fields[list_position(header, name)]) FOR name IN list_distinct(header)]) AS cell
FROM $_file_lines WHERE accepted AND line_no > 1 AND line <> '' AND len(fields) = len(header)
