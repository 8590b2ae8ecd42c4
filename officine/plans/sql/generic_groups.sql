SELECT id_groupe, first(libelle_groupe ORDER BY id) AS libelle_groupe, count(DISTINCT cis) AS nb_medicaments,
    string_agg(DISTINCT titulaire, ',' ORDER BY titulaire) AS laboratoires
FROM generiques LEFT JOIN specialites USING (cis) GROUP BY id_groupe
ORDER BY nb_medicaments DESC, id_groupe NULLS FIRST LIMIT 50
