WITH shares AS (
    SELECT code_substance, titulaire, count(*) AS n, n / sum(n) OVER (PARTITION BY code_substance) AS share
    FROM active_substances JOIN specialites USING (cis)
    WHERE etat_commercialisation = 'Commercialisée' AND titulaire <> '' GROUP BY code_substance, titulaire
)
SELECT code_substance, sum(n)::BIGINT AS nb_medicaments, count(*) AS nb_laboratoires,
    first(titulaire ORDER BY n DESC, titulaire) AS top_holder, max(share) AS top_share,
    sum(n * n) / (sum(n) * sum(n)) AS concentration
FROM shares GROUP BY code_substance
