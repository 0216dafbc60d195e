WITH measures AS (
    SELECT * FROM $_measures
    UNION ALL SELECT unnest(['monto_pia', 'monto_pim', 'monto_recaudado', 'tasa_ejecucion', 'respuesta_decimal',
        'respuesta_entero']), NULL
), boxes AS (
    SELECT measure, quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3
    FROM measures GROUP BY measure
), judged AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM measures JOIN boxes USING (measure)
)
SELECT measure, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS minimum,
    q1, median, q3, max(value) AS maximum, min(value) FILTER (inside) AS whisker_low,
    max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outside_count
FROM judged GROUP BY ALL
