SELECT
    (SELECT count(*) FROM specialites) AS total_medicaments,
    (SELECT count(*) FILTER (etat_commercialisation = 'Commercialisée') FROM specialites) AS commercialises,
    (SELECT count(*) FROM alertes) AS alertes_retraits,
    (SELECT count(DISTINCT titulaire) FROM specialites) AS laboratoires,
    (SELECT count(DISTINCT id_groupe) FROM generiques) AS groupes_generiques,
    (SELECT count(DISTINCT cis) FILTER (taux_remboursement <> '') FROM presentations) AS rembourses_secu,
    (SELECT max(executed_at) FILTER (status = 'OK') FROM scrape_log) AS derniere_maj
