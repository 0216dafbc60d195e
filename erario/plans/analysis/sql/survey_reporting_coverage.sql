WITH lines AS (
    SELECT sec_ejec, ano_doc, monto_recaudado,
        nullif(regexp_extract(@pad(departamento_ejecutora, 2), '^(0[1-9]|1\d|2[0-5])$'), '') AS code
    FROM $_municipal WHERE sec_ejec IS NOT NULL AND ano_doc BETWEEN 2012 AND 2026
), counted AS (SELECT *, count(code) OVER (PARTITION BY sec_ejec, ano_doc, code) AS n FROM lines),
units AS (
    SELECT sec_ejec, ano_doc, coalesce(first(code ORDER BY n DESC, code), '00') AS department,
        @cents(monto_recaudado) AS money,
        EXISTS (SELECT 1 FROM survey_answers s WHERE s.sec_ejec = counted.sec_ejec AND ano_aplicacion = ano_doc
            AND upper(@strip(estado)) = 'A') AS reported
    FROM counted GROUP BY sec_ejec, ano_doc
)
SELECT department, ano_doc, count(*) AS units, count(*) FILTER (reported) AS reporting_units,
    100 * reporting_units / count(*) AS reporting_percent, @cents(money) AS total_recaudado,
    @cents(CASE WHEN reported THEN money END) AS reporting_recaudado
FROM units GROUP BY department, ano_doc
