WITH products AS (
    SELECT key_value AS cis, fields[11] AS laboratoire FROM records WHERE feed = 'specialites' AND key_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY key_value ORDER BY load_no DESC, line_id DESC) = 1
),
counts AS (
    SELECT laboratoire, count(*) AS total_medicaments,
        count(*) FILTER (cis IN (SELECT fields[3] FROM records WHERE feed = 'generiques' AND last_load))
            AS avec_generique
    FROM products WHERE laboratoire <> '' GROUP BY laboratoire
)
SELECT *, total_medicaments - avec_generique AS sans_generique,
    ((2000 * avec_generique + total_medicaments) // (2 * total_medicaments)) / 10 AS ratio_generique_pct
FROM counts WHERE total_medicaments >= 3
