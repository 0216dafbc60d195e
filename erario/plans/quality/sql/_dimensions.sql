SELECT unnest(['completitud', 'exactitud', 'consistencia', 'integridad', 'razonabilidad', 'oportunidad',
    'unicidad', 'validez']) AS dimension, unnest(range(8)) AS place
