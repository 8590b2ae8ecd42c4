WITH numbers AS (
    SELECT taux_remboursement, regexp_extract(
        replace(prix_sans_honoraires, ',', '.'), '^[ \t\n\v\f\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1
    ) AS number
    FROM presentations WHERE prix_sans_honoraires <> '' AND taux_remboursement IS NOT NULL
),
totals AS (
    SELECT taux_remboursement, count(*) AS nb, sum(amount * 1000000)::HUGEINT AS millionths,
        round(min(amount), 2)::DOUBLE AS prix_min, round(max(amount), 2)::DOUBLE AS prix_max
    FROM (SELECT *, coalesce(TRY_CAST(number AS DECIMAL(24, 6)), 0) AS amount FROM numbers)
    GROUP BY ALL
)
SELECT taux_remboursement, nb,
    sign(millionths) * ((2 * abs(millionths) + 10000 * nb) // (20000 * nb)) / 100 AS prix_moyen, prix_min, prix_max
FROM totals
ORDER BY nb DESC, taux_remboursement
