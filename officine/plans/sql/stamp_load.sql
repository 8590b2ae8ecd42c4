SELECT fields[1] AS id_groupe, fields[2] AS libelle_groupe, fields[3] AS cis, fields[4] AS type_generique,
    fields[5] AS numero_tri, fetched_at AS updated_at
FROM records WHERE feed = 'generiques'
