SELECT *, total_medicaments - avec_generique AS sans_generique,
    ((2000 * avec_generique + total_medicaments) // (2 * total_medicaments)) / 10 AS ratio_generique_pct
FROM (
    SELECT titulaire AS laboratoire, count(cis) AS total_medicaments,
        count(*) FILTER (cis IN (SELECT cis FROM generiques)) AS avec_generique
    FROM specialites WHERE titulaire <> '' GROUP BY titulaire
)
WHERE total_medicaments >= 3
ORDER BY total_medicaments DESC, laboratoire LIMIT 30
