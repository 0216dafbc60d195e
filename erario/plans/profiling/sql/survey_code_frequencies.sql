WITH codes AS (
    SELECT ano_aplicacion::VARCHAR AS ano_aplicacion, estado, clasificacion, ind_resol_alcal_adjunto
    FROM survey_answers
), catalogues(field, pattern) AS (VALUES
    ('ano_aplicacion', '201\d|202[0-6]'), ('estado', '[AI]'), ('clasificacion', '[A-E]'),
    ('ind_resol_alcal_adjunto', '[AP]'))
SELECT * FROM $_frequencies
