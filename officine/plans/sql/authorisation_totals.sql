SELECT grouping(annee, type_amm, forme_pharma)::INT AS grouping_level, annee, type_amm, forme_pharma,
    count(*) AS nb, count(DISTINCT titulaire) AS nb_laboratoires
FROM dated_products GROUP BY CUBE (annee, type_amm, forme_pharma) HAVING nb > 0
