SELECT fields[1] AS cis, fields[2] AS denomination, fields[3] AS forme_pharma, fields[4] AS voies_admin,
    fields[5] AS statut_amm, fields[6] AS type_amm, fields[7] AS etat_commercialisation, fields[8] AS date_amm,
    fields[9] AS statut_bdm, fields[10] AS numero_autorisation_europeenne, fields[11] AS titulaire,
    fields[12] AS surveillance_renforcee, updated_at
FROM states WHERE feed = 'specialites' AND at_end
