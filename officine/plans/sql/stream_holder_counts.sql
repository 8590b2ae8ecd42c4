SELECT fields[11] AS titulaire, count(*) AS nb, count(*) FILTER (fields[7] = 'Commercialisée') AS commercialises
FROM states WHERE feed = 'specialites' AND at_end AND fields[1] IS NOT NULL AND titulaire <> '' GROUP BY ALL
