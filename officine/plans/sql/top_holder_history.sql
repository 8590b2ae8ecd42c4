SELECT titulaire, annee, count(*) AS nb_amm
FROM dated_products SEMI JOIN (FROM holder_sizes ORDER BY nb DESC, titulaire LIMIT 10) USING (titulaire)
WHERE annee >= '1995' GROUP BY ALL
ORDER BY annee, titulaire
