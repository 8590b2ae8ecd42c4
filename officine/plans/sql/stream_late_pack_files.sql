SELECT cip13, fields[1] AS cis, fields[9] AS taux_remboursement, fields[10] AS prix_sans_honoraires,
    updated_at, first_seen, n_deliveries
FROM (
    SELECT key_value AS cip13, last(fields ORDER BY load_no, line_id) AS fields, max(fetched_at) AS updated_at,
        min(fetched_at) AS first_seen, count(DISTINCT delivery_id) AS n_deliveries
    FROM records WHERE feed = 'presentations' AND key_value IS NOT NULL GROUP BY key_value
)
