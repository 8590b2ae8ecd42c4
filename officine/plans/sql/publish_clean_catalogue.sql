WITH cells AS (
    SELECT feed, id, key_value, updated_at, row_no, unnest(fields) AS text, generate_subscripts(fields, 1) AS place
    FROM (
        SELECT * REPLACE (if(feed = 'presentations', [key_value] || fields[:6] || fields[8:], fields) AS fields),
            row_number() OVER () AS row_no
        FROM stored_rows
    )
),
decoded AS (
    SELECT text, coalesce(
        CASE WHEN NOT regexp_matches(text, '[^\x00-\xFF]') THEN try(decode(unhex(array_to_string(
            [lpad(hex(ord(letter)), 2, '0') FOR letter IN string_split(text, '')], ''
        )))) END, text
    ) AS repaired FROM (SELECT DISTINCT text FROM cells WHERE text <> '')
),
tidied AS (
    -- The characters that Windows-1252 has from 0x80 to 0x9F.
    SELECT text, nullif(trim(translate(
        repaired,
        array_to_string([chr(code::INT) FOR code IN range(128, 160) IF code NOT IN (129, 141, 143, 144, 157)], ''),
        '€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ'
    ), ' ' || chr(160)), '') AS tidy FROM decoded
),
tidied_rows AS (
    SELECT feed, id, updated_at, coalesce(id::VARCHAR, key_value) AS row_key, list(tidy ORDER BY place) AS fields
    FROM cells LEFT JOIN tidied USING (text) GROUP BY feed, id, updated_at, key_value, row_no
),
screened AS (
    SELECT *, CASE WHEN cis IS NULL OR (id IS NULL AND fields[1] IS NULL) THEN 'no_key'
        WHEN cis NOT IN (SELECT fields[1] FROM tidied_rows WHERE feed = 'specialites' AND fields[1] IS NOT NULL)
        THEN 'orphan' END AS fault
    FROM (SELECT *, fields[CASE feed WHEN 'presentations' THEN 2 WHEN 'generiques' THEN 3 ELSE 1 END] AS cis
        FROM tidied_rows)
)
SELECT feed AS table_name, row_key, fields, coalesce(fault, if(row_number() OVER (
    PARTITION BY feed, fault, if(id IS NULL, fields[:1], fields) ORDER BY id, updated_at DESC, row_key
) = 1, 'kept', 'repeat')) AS outcome
FROM screened
