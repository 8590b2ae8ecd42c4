SELECT forme_pharma, count(*) AS nb FROM specialites WHERE forme_pharma IS NOT NULL GROUP BY ALL
ORDER BY nb DESC, forme_pharma LIMIT 20
