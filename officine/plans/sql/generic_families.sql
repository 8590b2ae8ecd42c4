WITH RECURSIVE links AS (
    SELECT DISTINCT a.id_groupe AS one, b.id_groupe AS other FROM group_members a JOIN group_members b USING (cis)
),
reach (id_groupe, relative) AS (
    SELECT id_groupe, id_groupe FROM generiques WHERE id_groupe IS NOT NULL
    UNION SELECT id_groupe, other FROM reach JOIN links ON one = relative
),
named AS (SELECT id_groupe, min(relative) AS family_id FROM reach GROUP BY ALL)
SELECT id_groupe, family_id, family_groups, family_products
FROM named JOIN (
    SELECT family_id, count(DISTINCT id_groupe) AS family_groups, count(DISTINCT cis) AS family_products
    FROM named JOIN generiques USING (id_groupe) GROUP BY ALL
) USING (family_id)
