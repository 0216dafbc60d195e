WITH named AS (
    SELECT *, nullif(upper(@strip(ejecutora_nombre)), '') AS name
    FROM (SELECT * FROM revenue_lines UNION ALL BY NAME SELECT * FROM revenue_reissues)
    WHERE nivel_gobierno = 'M' AND sec_ejec IS NOT NULL
), units AS (
    SELECT sec_ejec, count(row_no) = 0 AS is_new, arg_max(name, row_no) AS previous_name,
        any_value(name ORDER BY fecha_descarga DESC NULLS LAST, reissue_no DESC, row_no DESC) AS last_name
    FROM named GROUP BY sec_ejec
)
SELECT (row_number() OVER (ORDER BY is_new, sec_ejec))::INT AS id_entidad, sec_ejec, last_name AS ejecutora_nombre,
    previous_name,
    CASE WHEN is_new THEN 'inserted' WHEN last_name IS DISTINCT FROM previous_name THEN 'updated'
        ELSE 'unchanged' END AS status
FROM units
UNION ALL SELECT -1, NULL, 'No Especificado', 'No Especificado', 'unchanged'
