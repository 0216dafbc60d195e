WITH kept AS (SELECT *, 30 AS bins FROM $_measures WHERE measure LIKE 'respuesta%')
SELECT * FROM $_bins
