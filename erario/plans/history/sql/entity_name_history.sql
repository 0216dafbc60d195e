WITH counted AS (
    SELECT sec_ejec, ano_doc, upper(@strip(ejecutora_nombre)) AS name, count(*) AS n FROM revenue_lines
    WHERE sec_ejec IS NOT NULL AND ano_doc BETWEEN 2012 AND 2026 AND name <> '' GROUP BY ALL
), yearly AS (SELECT sec_ejec, ano_doc, first(name ORDER BY n DESC, name) AS name FROM counted GROUP BY ALL),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY sec_ejec ORDER BY ano_doc)
        - row_number() OVER (PARTITION BY sec_ejec, name ORDER BY ano_doc) AS run
    FROM yearly
), spans AS (SELECT sec_ejec, name, run, min(ano_doc) AS from_year, count(*)::INT AS years_seen FROM runs GROUP BY ALL)
SELECT sec_ejec, (row_number() OVER w)::INT AS version, name AS ejecutora_nombre, from_year,
    lead(from_year) OVER w - 1 AS to_year, to_year IS NULL AS is_current, years_seen
FROM spans WINDOW w AS (PARTITION BY sec_ejec ORDER BY from_year)
