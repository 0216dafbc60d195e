SELECT nivel_gobierno, count(*) AS row_count, min(ano_doc) AS first_year, max(ano_doc) AS last_year,
    count(DISTINCT sec_ejec) AS units, count(DISTINCT departamento_ejecutora_nombre) AS departments,
    count(DISTINCT archivo_origen) AS files, list_sort(list_distinct(list(ano_doc))) AS years,
    list_sort(list_distinct(list(fuente_financiamiento))) AS sources
FROM revenue_lines GROUP BY nivel_gobierno
