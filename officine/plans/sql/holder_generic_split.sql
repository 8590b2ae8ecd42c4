SELECT if(cis IN (SELECT cis FROM generiques), 'Développe des génériques', 'Pas de génériques') AS categorie,
    count(DISTINCT titulaire) AS nb_laboratoires, count(cis) AS nb_medicaments
FROM specialites WHERE titulaire IS NOT NULL GROUP BY 1
ORDER BY categorie
