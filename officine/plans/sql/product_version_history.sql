WITH seen AS (
    SELECT key_value AS cis, load_no, fetched_at, arg_max([fields[5], fields[7], fields[11]], line_id) AS state
    FROM records WHERE feed = 'specialites' AND key_value IS NOT NULL GROUP BY ALL
),
starts AS (SELECT * FROM seen QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cis ORDER BY load_no))
SELECT cis, (row_number() OVER timeline)::INT AS version_no, state[1] AS statut_amm,
    state[2] AS etat_commercialisation, state[3] AS titulaire, fetched_at AS valid_from,
    lead(fetched_at) OVER timeline AS valid_to
FROM starts WINDOW timeline AS (PARTITION BY cis ORDER BY load_no)
