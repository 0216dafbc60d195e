WITH lines AS (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (row_no, archivo_origen))) AS content FROM $_municipal)
SELECT row_no, count(*) OVER k AS key_rows, min(row_no) OVER k AS first_row_no,
    row_number() OVER (k ORDER BY row_no) AS occurrence, count(*) OVER (PARTITION BY content) AS copy_rows
FROM lines
WINDOW k AS (PARTITION BY ano_doc, mes_doc, sec_ejec, fuente_financiamiento, rubro, generica, subgenerica)
QUALIFY key_rows > 1
