SELECT resource_id, line_no,
    @whole(cell['sec_ejec'], BIGINT) AS sec_ejec,
    @whole(cell['ano_aplicacion'], INT) AS ano_aplicacion,
    @whole(cell['periodo'], BIGINT) AS periodo,
    @whole(cell['formulario_id'], BIGINT) AS formulario_id,
    @whole(cell['ano_estadistica'], INT) AS ano_estadistica,
    @whole(cell['ano_estadistica_desc'], INT) AS ano_estadistica_desc,
    @whole(cell['mes_estadistica'], INT) AS mes_estadistica,
    CASE WHEN @strip(cell['estado_registro']) <> '' THEN cell['estado_registro'] END AS estado_registro,
    CASE WHEN @strip(cell['estado']) <> '' THEN cell['estado'] END AS estado,
    CASE WHEN @strip(cell['clasificacion']) <> '' THEN cell['clasificacion'] END AS clasificacion,
    @time(cell['usuario_creacion_fecha']) AS usuario_creacion_fecha,
    @time(cell['usuario_fecha_envio']) AS usuario_fecha_envio,
    CASE WHEN @strip(cell['correo']) <> '' THEN cell['correo'] END AS correo,
    CASE WHEN @strip(cell['ind_resol_alcal_adjunto']) <> '' THEN cell['ind_resol_alcal_adjunto'] END AS ind_resol_alcal_adjunto,
    @time(cell['fecha_resol_alcal_adjunto']) AS fecha_resol_alcal_adjunto,
    @whole(cell['sec_ejec_1'], BIGINT) AS sec_ejec_1,
    @whole(cell['formulario_id_1'], BIGINT) AS formulario_id_1,
    @whole(cell['pregunta_id'], BIGINT) AS pregunta_id,
    @whole(cell['respuesta_id'], BIGINT) AS respuesta_id,
    CASE WHEN @strip(cell['respuesta_texto']) <> '' THEN cell['respuesta_texto'] END AS respuesta_texto,
    @number(cell['respuesta_decimal']) AS respuesta_decimal,
    @number(cell['respuesta_entero']) AS respuesta_entero,
    @time(cell['respuesta_fecha']) AS respuesta_fecha,
    CASE WHEN @strip(cell['estado_registro_1']) <> '' THEN cell['estado_registro_1'] END AS estado_registro_1
FROM $_file_rows WHERE nombre_fuente = 'survey'
