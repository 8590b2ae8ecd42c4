WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.cis AS one, b.cis AS other FROM group_members a JOIN group_members b USING (id_groupe)
),
reached (cis, hops, nearest_source) USING KEY (cis) AS (
    SELECT DISTINCT cis, 0, cis FROM alertes WHERE type_info = 'Retrait du marché' AND cis IS NOT NULL
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_source) FROM reached JOIN neighbours ON one = cis
    WHERE other NOT IN (SELECT cis FROM recurring.reached) GROUP BY other
)
SELECT * FROM reached
