SELECT table_name, code, cis, etat_commercialisation, updated_at AS last_seen,
    (max(updated_at::DATE) OVER (PARTITION BY table_name) - updated_at::DATE)::INT AS days_behind
FROM (
    SELECT 'specialites' AS table_name, cis AS code, cis, etat_commercialisation, updated_at FROM specialites
    UNION ALL SELECT 'presentations', cip13, cis, etat_commercialisation, updated_at FROM presentations
)
QUALIFY updated_at < max(updated_at) OVER (PARTITION BY table_name)
