SELECT grade AS valeur_smr, rate_pct, count(*) AS nb_presentations, count(DISTINCT cis) AS nb_medicaments,
    nb_presentations / sum(nb_presentations) OVER (PARTITION BY grade) AS grade_share
FROM typed_packs JOIN latest_opinions USING (cis)
WHERE feed = 'smr' GROUP BY grade, rate_pct
