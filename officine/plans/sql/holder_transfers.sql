WITH held AS (
    SELECT key_value AS cis, load_no, updated_at, arg_max(fields, line_id)[11] AS holder FROM all_rows
    WHERE feed = 'specialites' AND key_value IS NOT NULL GROUP BY ALL
),
repaired AS (
    SELECT * REPLACE (coalesce(
        CASE WHEN NOT regexp_matches(holder, '[^\x00-\xFF]') THEN try(decode(unhex(array_to_string(
            [lpad(hex(ord(letter)), 2, '0') FOR letter IN string_split(holder, '')], ''
        )))) END, holder
    ) AS holder) FROM held WHERE holder <> ''
),
steps AS (
    SELECT *, lag(holder) OVER (PARTITION BY cis ORDER BY load_no) AS earlier FROM repaired
)
SELECT earlier AS from_holder, holder AS to_holder, count(DISTINCT cis) AS nb_medicaments,
    min(updated_at) AS first_seen, max(updated_at) AS last_seen
FROM steps WHERE earlier <> holder GROUP BY ALL
