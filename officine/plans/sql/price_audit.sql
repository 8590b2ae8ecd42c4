SELECT cip13, problem, prix_sans_honoraires, prix_honoraires, prix_avec_honoraires
FROM (
    SELECT *, 'unreadable' AS problem FROM typed_packs
    WHERE (prix_sans_honoraires <> '' AND price IS NULL) OR (prix_honoraires <> '' AND fee IS NULL)
        OR (prix_avec_honoraires <> '' AND price_with_fee IS NULL)
    UNION ALL SELECT *, 'thousands' FROM typed_packs
    WHERE price IS NOT NULL AND len(string_split(prix_sans_honoraires, ',')) = 3
    UNION ALL SELECT *, 'fee_mismatch' FROM typed_packs WHERE price + fee <> price_with_fee
)
