SELECT titulaire, name_key, nb,
    first_value(titulaire) OVER (PARTITION BY name_key ORDER BY nb DESC, titulaire) AS canonical,
    (sum(nb) OVER (PARTITION BY name_key))::BIGINT AS nb_total
FROM (
    SELECT *,
        upper(strip_accents(regexp_replace(titulaire, '[^A-Za-z0-9À-ÅÇ-ÏÑ-ÖÙ-Ýà-åç-ïñ-öù-ý]', '', 'g'))) AS name_key
    FROM holder_sizes
)
WHERE name_key <> ''
