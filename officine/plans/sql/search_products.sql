SELECT * EXCLUDE (row_limit, row_offset)
FROM (
    SELECT request_id, row_limit, row_offset,
        row_number() OVER (PARTITION BY request_id ORDER BY
            denomination NULLS FIRST, product.cis NULLS FIRST, forme_pharma NULLS FIRST, voies_admin NULLS FIRST,
            statut_amm NULLS FIRST, type_amm NULLS FIRST, etat_commercialisation NULLS FIRST, date_amm NULLS FIRST,
            statut_bdm NULLS FIRST, numero_autorisation_europeenne NULLS FIRST, product.titulaire NULLS FIRST,
            surveillance_renforcee NULLS FIRST, updated_at
        ) AS match_no,
        product.*
    FROM (
        SELECT *, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals, lower(capitals) AS smalls
        FROM user_requests WHERE route = 'search'
    ) request
    JOIN specialites product
        ON (coalesce(statut, '') = '' OR statut = statut_amm)
        AND (coalesce(etat, '') = '' OR etat = etat_commercialisation)
        AND (coalesce(q, '') = ''
            OR translate(denomination, capitals, smalls) LIKE translate('%' || q || '%', capitals, smalls))
        AND (coalesce(request.titulaire, '') = ''
            OR translate(product.titulaire, capitals, smalls)
                LIKE translate('%' || request.titulaire || '%', capitals, smalls))
)
WHERE coalesce(row_limit, 100) <= 500 AND coalesce(row_offset, 0) >= 0
    AND match_no - coalesce(row_offset, 0) BETWEEN 1 AND coalesce(row_limit, 100)
