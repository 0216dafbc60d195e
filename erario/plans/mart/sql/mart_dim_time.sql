SELECT (row_number() OVER (ORDER BY anio, mes))::INT AS id_tiempo, make_date(anio, mes, 1) AS fecha_inicio_mes,
    anio, mes,
    ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre',
        'Noviembre', 'Diciembre'][mes] AS nombre_mes,
    nombre_mes[1:3] AS nombre_corto_mes,
    'T' || ((mes - 1) // 3 + 1) AS trimestre, 'S' || ((mes - 1) // 6 + 1) AS semestre,
    'B' || ((mes - 1) // 2 + 1) AS bimestre
FROM (SELECT DISTINCT ano_doc AS anio, mes_doc AS mes FROM $revenue_silver_repair WHERE mes_doc BETWEEN 1 AND 12)
UNION ALL SELECT -1, DATE '1900-01-01', 0, 0, 'No Especificado', 'N/E', 'T0', 'S0', 'B0'
