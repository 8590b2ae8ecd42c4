SELECT type_info, count(*) AS nb FROM alertes WHERE type_info IS NOT NULL GROUP BY ALL
ORDER BY nb DESC, type_info
