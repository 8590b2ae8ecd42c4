SELECT *, rank() OVER (PARTITION BY annee ORDER BY nb_amm DESC) AS year_rank,
    nb_amm / sum(nb_amm) OVER (PARTITION BY annee) AS year_share,
    (sum(nb_amm) OVER (PARTITION BY titulaire ORDER BY annee))::BIGINT AS running_total
FROM (
    SELECT titulaire, annee, count(*) AS nb_amm FROM dated_products
    WHERE titulaire <> '' AND annee >= '1995' GROUP BY ALL
)
