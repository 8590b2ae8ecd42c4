WITH formulas AS (
    SELECT cis, list_sort(list(DISTINCT [code_substance, dosage])) AS formula FROM compositions
    WHERE nature_composant = 'SA' AND code_substance IS NOT NULL GROUP BY cis
)
SELECT cis, min(cis) OVER alike AS class_id, count(*) OVER alike AS class_size,
    count(*) FILTER (marketed) OVER alike - marketed::INT AS marketed_alternatives
FROM (SELECT *, etat_commercialisation IS NOT DISTINCT FROM 'Commercialisée' AS marketed FROM specialites)
JOIN formulas USING (cis)
WINDOW alike AS (PARTITION BY forme_pharma, formula)
