SELECT cis, denomination,
    (SELECT count(*) FROM presentations child WHERE child.cis = product.cis) AS nb_presentations,
    (SELECT count(*) FROM compositions child WHERE child.cis = product.cis) AS nb_compositions,
    (SELECT count(*) FROM generiques child WHERE child.cis = product.cis) AS nb_generiques,
    (SELECT count(*) FROM alertes child WHERE child.cis = product.cis) AS nb_alertes,
    (SELECT count(*) FROM smr child WHERE child.cis = product.cis) AS nb_smr,
    (SELECT count(*) FROM asmr child WHERE child.cis = product.cis) AS nb_asmr,
    (SELECT coalesce(list(cip13 ORDER BY cip13), []) FROM presentations child
        WHERE child.cis = product.cis AND cip13 IS NOT NULL) AS pack_codes
FROM specialites product
