SELECT route, count(*) AS nb_medicaments,
    count(*) FILTER (etat_commercialisation = 'Commercialisée') AS commercialises,
    count(DISTINCT titulaire) AS nb_laboratoires
FROM (
    SELECT *, unnest(list_distinct([trim(piece, ' ') FOR piece IN string_split(voies_admin, ';')])) AS route
    FROM specialites
)
WHERE route <> '' GROUP BY route
