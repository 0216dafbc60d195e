WITH flags AS $_registry_flags
SELECT row_no, rule, dimension, anio, idmunici, ccdd, ccpp, ccdi, ubigeo, departamento, provincia,
    distrito, tipomuni
FROM $_broken_rules JOIN municipal_registry USING (row_no)
