WITH RECURSIVE links AS (
    SELECT a.code_substance AS one, b.code_substance AS other,
        count(*) / sum(count(*)) OVER (PARTITION BY a.code_substance) AS share
    FROM active_substances a JOIN active_substances b ON a.cis = b.cis AND a.code_substance <> b.code_substance
    GROUP BY one, other
),
nodes AS (SELECT one AS code_substance, count(*) AS nb_partners, count(*) OVER () AS n FROM links GROUP BY one),
scores (iteration, code_substance, n, score) AS (
    SELECT 0, code_substance, n, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, other, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN links ON one = code_substance WHERE iteration < 20 GROUP BY iteration, other, n
)
SELECT code_substance, nb_partners, score FROM nodes JOIN scores USING (code_substance) WHERE iteration = 20
