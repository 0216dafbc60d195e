-- Repaired revenue with its classifiers as the mart holds them.
SELECT * REPLACE (
    coalesce(@strip(fuente_financiamiento), 'No Especificado') AS fuente_financiamiento,
    coalesce(@strip(fuente_financiamiento_nombre), 'No Especificado') AS fuente_financiamiento_nombre,
    coalesce(@strip(rubro), 'No Especificado') AS rubro,
    coalesce(@strip(rubro_nombre), 'No Especificado') AS rubro_nombre,
    coalesce(@strip(generica), 'No Especificado') AS generica,
    coalesce(@strip(generica_nombre), 'No Especificado') AS generica_nombre,
    coalesce(@strip(subgenerica), 'No Especificado') AS subgenerica,
    coalesce(@strip(subgenerica_nombre), 'No Especificado') AS subgenerica_nombre)
FROM $revenue_silver_repair
