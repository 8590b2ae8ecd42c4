SELECT (SELECT coalesce(max(id), 0) FROM compositions) + row_number() OVER (ORDER BY load_no, line_id) AS id,
    fields[1] AS cis, fields[2] AS designation_elem_pharma, fields[3] AS code_substance,
    fields[4] AS denomination_substance, fields[5] AS dosage, fields[6] AS ref_dosage, fields[7] AS nature_composant,
    fields[8] AS numero_liaison, fetched_at AS updated_at
FROM records WHERE feed = 'compositions' QUALIFY last_load
UNION ALL
SELECT * FROM compositions WHERE NOT EXISTS (FROM usable WHERE feed = 'compositions')
