SELECT cip13, pack.cis, taux_remboursement, declared_on, id AS smr_id, day AS smr_date, grade AS valeur_smr
FROM typed_packs pack
ASOF LEFT JOIN (
    FROM opinions WHERE feed = 'smr' QUALIFY id = max(id) OVER (PARTITION BY cis, day)
) opinion ON pack.cis = opinion.cis AND declared_on >= day
