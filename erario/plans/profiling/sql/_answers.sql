-- One row per non-null numeric answer.
UNPIVOT (SELECT respuesta_decimal, respuesta_entero FROM survey_answers)
ON COLUMNS(*) INTO NAME measure VALUE value
