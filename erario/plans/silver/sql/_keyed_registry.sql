-- The registry's identifying columns, with its padded keys and the key that its codes compose.
SELECT row_no, anio, idmunici, ccdd, ccpp, ccdi, ubigeo, departamento, provincia, distrito, tipomuni,
    @pad(ubigeo, 6) AS padded,
    @pad(idmunici, 6) AS padded_id,
    @pad(ccdd, 2) || @pad(ccpp, 2) || @pad(ccdi, 2) AS composed
FROM municipal_registry
