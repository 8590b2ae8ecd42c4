WITH children AS (
    SELECT *, EXISTS (FROM specialites WHERE specialites.cis = stored_rows.cis) AS known FROM stored_rows
)
SELECT feed AS table_name, count(fields) AS n_rows, count(fields) FILTER (cis IS NULL) AS n_null_cis,
    count(cis) FILTER (NOT known) AS n_orphan_rows, count(DISTINCT cis) FILTER (NOT known) AS n_orphan_codes,
    (SELECT count(cis) FROM specialites) - count(DISTINCT cis) FILTER (known) AS n_products_without
FROM layouts LEFT JOIN children USING (feed)
WHERE feed <> 'specialites' GROUP BY feed
