WITH uses AS (SELECT *, count(*) OVER (PARTITION BY code_substance) AS n FROM active_substances)
SELECT *, nb_both * (SELECT count(DISTINCT cis) FROM uses) / (nb_a * nb_b) AS lift
FROM (
    SELECT a.code_substance AS code_a, b.code_substance AS code_b, count(*) AS nb_both, a.n AS nb_a, b.n AS nb_b
    FROM uses a JOIN uses b ON a.cis = b.cis AND a.code_substance < b.code_substance GROUP BY ALL
)
