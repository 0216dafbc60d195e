WITH codes AS (
    SELECT nivel_gobierno, fuente_financiamiento, rubro, ano_doc::VARCHAR AS ano_doc,
        mes_doc::VARCHAR AS mes_doc, @pad(departamento_ejecutora, 2) AS departamento_ejecutora
    FROM revenue_lines
), catalogues(field, pattern) AS (VALUES
    ('nivel_gobierno', '[ERM]'), ('fuente_financiamiento', '[1-5]'), ('rubro', '\d\d?'),
    ('ano_doc', '201[2-9]|202[0-6]'), ('mes_doc', '[1-9]|1[0-2]'),
    ('departamento_ejecutora', '0[1-9]|1\d|2[0-5]'))
SELECT * FROM $_frequencies
