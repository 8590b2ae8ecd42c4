-- Named subqueries that every statement in this folder may use.
WITH
layouts (feed, layout_width, feed_no, key_place) AS (
    VALUES ('specialites', 12, 1, 1), ('presentations', 13, 2, 7), ('compositions', 8, 3, NULL),
        ('generiques', 5, 4, NULL), ('alertes', 3, 5, NULL), ('smr', 6, 6, NULL), ('asmr', 6, 7, NULL)
),
decoded_lines AS (
    SELECT *, string_split(line_text, chr(9)) AS pieces, regexp_full_match(line_text, ' *') AS blank
    FROM (
        SELECT line_id, delivery_id, regexp_replace(coalesce(array_to_string(
            [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(line_bytes), '..')], ''), ''), '\r$', ''
        ) AS line_text
        FROM feed_lines
    )
),
widths AS (
    SELECT delivery_id, arg_min(len(pieces), line_id)::INT AS file_width FROM decoded_lines WHERE NOT blank GROUP BY ALL
),
attempts AS (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY fetched_at, delivery_id) AS attempt_no,
        attempt_no = count(*) OVER (PARTITION BY feed) AS last_attempt
    FROM deliveries JOIN layouts USING (feed)
),
usable AS (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY attempt_no) AS load_no,
        load_no = count(*) OVER (PARTITION BY feed) AS last_load
    FROM attempts JOIN widths USING (delivery_id)
    WHERE http_status < 400
),
records AS (
    SELECT *, fields[key_place] AS key_value
    FROM (
        SELECT usable.*, line_id, row_number() OVER (PARTITION BY delivery_id ORDER BY line_id) AS record_no,
            [CASE WHEN pieces[place] NOT IN (
                '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
            ) THEN pieces[place] END FOR place IN generate_series(1, layout_width)] AS fields
        FROM usable JOIN decoded_lines USING (delivery_id)
        WHERE NOT blank AND len(pieces) <= file_width
    )
),
stored_rows AS (
    SELECT 'specialites' AS feed, NULL::BIGINT AS id, cis, cis AS key_value, updated_at,
        [cis, denomination, forme_pharma, voies_admin, statut_amm, type_amm, etat_commercialisation, date_amm,
            statut_bdm, numero_autorisation_europeenne, titulaire, surveillance_renforcee] AS fields
    FROM specialites
    UNION ALL SELECT 'presentations', NULL, cis, cip13, updated_at,
        [cis, cip7, libelle, statut_admin, etat_commercialisation, date_declaration_commercialisation, cip13,
            agrement_collectivites, taux_remboursement, prix_sans_honoraires, prix_avec_honoraires,
            prix_honoraires, indications_remboursement]
    FROM presentations
    UNION ALL SELECT 'compositions', id, cis, NULL, updated_at,
        [cis, designation_elem_pharma, code_substance, denomination_substance, dosage, ref_dosage,
            nature_composant, numero_liaison]
    FROM compositions
    UNION ALL SELECT 'generiques', id, cis, NULL, updated_at,
        [id_groupe, libelle_groupe, cis, type_generique, numero_tri]
    FROM generiques
    UNION ALL SELECT 'alertes', id, cis, NULL, updated_at, [cis, type_info, lien_html]
    FROM alertes
    UNION ALL SELECT 'smr', id, cis, NULL, updated_at,
        [cis, code_dossier_has, motif_evaluation, date_avis_commission, valeur_smr, libelle_smr]
    FROM smr
    UNION ALL SELECT 'asmr', id, cis, NULL, updated_at,
        [cis, code_dossier_has, motif_evaluation, date_avis_commission, valeur_asmr, libelle_asmr]
    FROM asmr
),
-- The stored rows count as load 0.
all_rows AS (
    SELECT feed, 0 AS load_no, 0 AS line_id, key_value, fields, updated_at FROM stored_rows
    UNION ALL SELECT feed, load_no, line_id, key_value, fields, fetched_at FROM records
),
-- Every table as it stands after each number of loads, from none to all.
states AS (
    SELECT feed, after_load, fields, updated_at, after_load = max(after_load) OVER (PARTITION BY feed) AS at_end
    FROM all_rows JOIN (SELECT DISTINCT feed, load_no AS after_load FROM all_rows) USING (feed)
    JOIN layouts USING (feed)
    WHERE load_no = after_load OR (load_no < after_load AND key_place IS NOT NULL)
    QUALIFY key_value IS NULL
        OR row_number() OVER (PARTITION BY feed, after_load, key_value ORDER BY load_no DESC, line_id DESC) = 1
),
loads AS (
    SELECT delivery_id, feed AS table_name, fetched_at AS executed_at, rows_inserted,
        (SELECT count(*) FROM states WHERE states.feed = usable.feed AND after_load = load_no) AS table_rows,
        CASE WHEN key_place IS NULL THEN
            (SELECT coalesce(max(id), 0) FROM stored_rows WHERE stored_rows.feed = usable.feed)
            + sum(rows_inserted) OVER (PARTITION BY feed ORDER BY load_no)
        END::BIGINT AS max_id
    FROM usable JOIN (SELECT delivery_id, count(*) AS rows_inserted FROM records GROUP BY ALL) USING (delivery_id)
),
price_values AS (
    SELECT DISTINCT text, (TRY_CAST(replace(text, ',', '') AS DECIMAL(11, 0)) * 0.01)::DECIMAL(11, 2) AS amount
    FROM (SELECT unnest([prix_sans_honoraires, prix_avec_honoraires, prix_honoraires]) AS text FROM presentations)
    WHERE regexp_full_match(text, '[0-9]{1,6}(,[0-9]{3})?,[0-9]{2}')
),
slashed_days AS (
    SELECT text, try_strptime(text, '%d/%m/%Y')::DATE AS day
    FROM (SELECT date_amm AS text FROM specialites UNION SELECT date_declaration_commercialisation FROM presentations)
    WHERE regexp_full_match(text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND day >= DATE '1900-01-01'
),
typed_packs AS (
    SELECT *,
        (SELECT amount FROM price_values WHERE text = prix_sans_honoraires) AS price,
        (SELECT amount FROM price_values WHERE text = prix_avec_honoraires) AS price_with_fee,
        (SELECT amount FROM price_values WHERE text = prix_honoraires) AS fee,
        TRY_CAST(regexp_extract(taux_remboursement, '^([0-9]{1,3}) ?%$', 1) AS INT) AS rate_pct,
        (SELECT day FROM slashed_days WHERE text = date_declaration_commercialisation) AS declared_on
    FROM presentations
),
opinions AS (
    SELECT feed, id, cis, fields[5] AS grade, try_strptime(fields[4], '%Y%m%d')::DATE AS day
    FROM stored_rows
    WHERE feed IN ('smr', 'asmr') AND cis IS NOT NULL
        AND regexp_full_match(fields[4], '[0-9]{8}') AND day >= DATE '1900-01-01'
),
latest_opinions AS (
    SELECT * FROM opinions QUALIFY row_number() OVER (PARTITION BY feed, cis ORDER BY day DESC, id DESC) = 1
),
dated_products AS (
    SELECT *, nullif(regexp_extract(date_amm, '[0-9]{4}$'), '') AS annee FROM specialites
),
holder_sizes AS (
    SELECT titulaire, count(*) AS nb FROM specialites WHERE titulaire <> '' GROUP BY ALL
),
active_substances AS (
    SELECT DISTINCT cis, code_substance FROM compositions
    WHERE nature_composant = 'SA' AND cis IS NOT NULL AND code_substance IS NOT NULL
),
group_members AS (
    SELECT id_groupe, cis, bool_or(type_generique = '0') AS originator FROM generiques
    WHERE id_groupe IS NOT NULL AND cis IS NOT NULL
    GROUP BY ALL
)
