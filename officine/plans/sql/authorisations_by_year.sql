SELECT annee, count(*) AS nb_amm FROM dated_products WHERE annee >= '1990' GROUP BY ALL
ORDER BY annee
