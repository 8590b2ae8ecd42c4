WITH fetched AS (
    SELECT key_value AS cis, arg_max(fields, line_id) AS now FROM records
    WHERE feed = 'specialites' AND last_load AND key_value IS NOT NULL GROUP BY ALL
),
stored AS (SELECT cis, fields AS earlier FROM stored_rows WHERE feed = 'specialites' AND cis IS NOT NULL)
SELECT cis, CASE WHEN earlier IS NULL THEN 'added' WHEN now IS NULL THEN 'missing' ELSE 'changed' END AS change_type,
    list_filter(
        ['cis', 'denomination', 'forme_pharma', 'voies_admin', 'statut_amm', 'type_amm', 'etat_commercialisation',
            'date_amm', 'statut_bdm', 'numero_autorisation_europeenne', 'titulaire', 'surveillance_renforcee'],
        lambda name, place: earlier IS NOT NULL AND now IS NOT NULL AND earlier[place] IS DISTINCT FROM now[place]
    ) AS changed_columns
FROM stored FULL JOIN fetched USING (cis)
WHERE earlier IS DISTINCT FROM now AND EXISTS (FROM usable WHERE feed = 'specialites')
