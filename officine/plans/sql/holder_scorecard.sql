WITH children AS (
    SELECT titulaire, feed, fields FROM stored_rows JOIN specialites USING (cis) WHERE feed <> 'specialites'
    UNION ALL SELECT fields[11], feed, fields FROM stored_rows WHERE feed = 'specialites'
)
SELECT titulaire, count(*) FILTER (feed = 'specialites') AS nb_medicaments,
    count(*) FILTER (feed = 'specialites' AND fields[7] = 'Commercialisée') AS commercialises,
    count(*) FILTER (feed = 'presentations') AS nb_presentations,
    count(*) FILTER (feed = 'presentations' AND fields[9] <> '') AS nb_rembourses,
    count(DISTINCT fields[3]) FILTER (feed = 'compositions' AND fields[7] = 'SA') AS nb_substances,
    count(DISTINCT fields[1]) FILTER (feed = 'generiques') AS nb_groupes,
    count(*) FILTER (feed = 'alertes') AS nb_alertes
FROM children WHERE titulaire <> '' GROUP BY titulaire
