WITH cells AS (
    SELECT table_name, column_name, fields, fields[place] AS value
    FROM (
        SELECT feed AS table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
        FROM (VALUES
            ('specialites', ['cis', 'denomination', 'forme_pharma', 'voies_admin', 'statut_amm', 'type_amm',
                'etat_commercialisation', 'date_amm', 'statut_bdm', 'numero_autorisation_europeenne', 'titulaire',
                'surveillance_renforcee']),
            ('presentations', ['cis', 'cip7', 'libelle', 'statut_admin', 'etat_commercialisation',
                'date_declaration_commercialisation', 'cip13', 'agrement_collectivites', 'taux_remboursement',
                'prix_sans_honoraires', 'prix_avec_honoraires', 'prix_honoraires', 'indications_remboursement']),
            ('compositions', ['cis', 'designation_elem_pharma', 'code_substance', 'denomination_substance', 'dosage',
                'ref_dosage', 'nature_composant', 'numero_liaison']),
            ('generiques', ['id_groupe', 'libelle_groupe', 'cis', 'type_generique', 'numero_tri']),
            ('alertes', ['cis', 'type_info', 'lien_html']),
            ('smr', ['cis', 'code_dossier_has', 'motif_evaluation', 'date_avis_commission', 'valeur_smr',
                'libelle_smr']),
            ('asmr', ['cis', 'code_dossier_has', 'motif_evaluation', 'date_avis_commission', 'valeur_asmr',
                'libelle_asmr'])
        ) text_columns (feed, names)
    )
    LEFT JOIN stored_rows ON feed = table_name
)
SELECT table_name, column_name, count(fields) AS n_rows, count(fields) - count(value) AS n_null,
    count(*) FILTER (value = '') AS n_empty, count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS n_padded,
    count(DISTINCT value) AS n_distinct, max(length(value))::INT AS max_length
FROM cells GROUP BY ALL
