SELECT id_groupe, count(*) FILTER (originator) AS originator_packs, count(*) FILTER (NOT originator) AS generic_packs,
    (median(price::DECIMAL(18, 3)) FILTER (originator))::DOUBLE AS originator_median,
    (median(price::DECIMAL(18, 3)) FILTER (NOT originator))::DOUBLE AS generic_median,
    generic_median / nullif(originator_median, 0) AS price_ratio
FROM group_members JOIN typed_packs USING (cis)
WHERE price IS NOT NULL GROUP BY id_groupe HAVING originator_packs > 0 AND generic_packs > 0
