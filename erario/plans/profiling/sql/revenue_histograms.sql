WITH measures AS $_measures,
kept AS (
    SELECT *, 40 AS bins FROM measures WHERE measure = 'monto_recaudado'
    QUALIFY value BETWEEN 0 AND quantile_cont(value, 0.95) OVER ()
    UNION ALL
    SELECT *, 50 FROM measures WHERE measure = 'tasa_ejecucion' AND round(value, 11) BETWEEN 0 AND 150
)
SELECT * FROM $_bins
