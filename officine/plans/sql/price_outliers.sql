SELECT id_groupe, cip13, cis, price, middle::DOUBLE AS group_median, group_packs
FROM (
    SELECT *, median(price::DECIMAL(18, 3)) OVER (PARTITION BY id_groupe) AS middle,
        count(*) OVER (PARTITION BY id_groupe) AS group_packs
    FROM group_members JOIN typed_packs USING (cis) WHERE price IS NOT NULL
)
WHERE price > 10 * middle OR 10 * price < middle
