SELECT resource_id, line_no,
    @whole(cell['ano_doc'], INT) AS ano_doc,
    @whole(cell['mes_doc'], INT) AS mes_doc,
    cell['nivel_gobierno'] AS nivel_gobierno,
    cell['nivel_gobierno_nombre'] AS nivel_gobierno_nombre,
    cell['sector'] AS sector,
    cell['pliego'] AS pliego,
    @whole(cell['sec_ejec'], BIGINT) AS sec_ejec,
    cell['ejecutora'] AS ejecutora,
    cell['ejecutora_nombre'] AS ejecutora_nombre,
    cell['departamento_ejecutora'] AS departamento_ejecutora,
    cell['departamento_ejecutora_nombre'] AS departamento_ejecutora_nombre,
    cell['provincia_ejecutora'] AS provincia_ejecutora,
    cell['provincia_ejecutora_nombre'] AS provincia_ejecutora_nombre,
    cell['distrito_ejecutora'] AS distrito_ejecutora,
    cell['distrito_ejecutora_nombre'] AS distrito_ejecutora_nombre,
    cell['fuente_financiamiento'] AS fuente_financiamiento,
    cell['fuente_financiamiento_nombre'] AS fuente_financiamiento_nombre,
    cell['rubro'] AS rubro,
    cell['rubro_nombre'] AS rubro_nombre,
    cell['tipo_recurso'] AS tipo_recurso,
    cell['generica'] AS generica,
    cell['generica_nombre'] AS generica_nombre,
    cell['subgenerica'] AS subgenerica,
    cell['subgenerica_nombre'] AS subgenerica_nombre,
    cell['subgenerica_det'] AS subgenerica_det,
    cell['especifica'] AS especifica,
    cell['especifica_det'] AS especifica_det,
    @number(cell['monto_pia']) AS monto_pia,
    @number(cell['monto_pim']) AS monto_pim,
    @number(cell['monto_recaudado']) AS monto_recaudado,
    archivo_origen
FROM $_file_rows WHERE nombre_fuente = 'revenue'
