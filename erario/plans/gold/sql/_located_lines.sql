-- Repaired revenue with the registry's description of each line's municipality.
SELECT lines.*, departamento, provincia, distrito, tipomuni, ccdd, ccpp, ccdi
FROM $revenue_silver_repair lines LEFT JOIN $registry_silver_repair USING (ubigeo)
