SELECT delivery_id, fields[1] AS cis, fields[2] AS cip7, fields[3] AS libelle, fields[4] AS statut_admin,
    fields[5] AS etat_commercialisation, fields[6] AS date_declaration_commercialisation, fields[7] AS cip13,
    fields[8] AS agrement_collectivites, fields[9] AS taux_remboursement, fields[10] AS prix_sans_honoraires,
    fields[11] AS prix_avec_honoraires, fields[12] AS prix_honoraires, fields[13] AS indications_remboursement
FROM records WHERE feed = 'presentations'
