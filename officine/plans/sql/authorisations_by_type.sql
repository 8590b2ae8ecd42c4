SELECT type_amm, statut_amm, count(*) AS nb FROM specialites WHERE type_amm IS NOT NULL GROUP BY ALL
ORDER BY nb DESC, type_amm, statut_amm NULLS FIRST
