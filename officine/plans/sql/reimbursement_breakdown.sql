SELECT taux_remboursement, count(*) AS nb_presentations, count(DISTINCT cis) AS nb_medicaments
FROM presentations WHERE taux_remboursement <> '' GROUP BY ALL
ORDER BY nb_presentations DESC, taux_remboursement
