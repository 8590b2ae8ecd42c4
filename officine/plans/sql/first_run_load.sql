WITH counts AS (
    SELECT feed, layouts.key_place, count(line_id) AS n_records, count(DISTINCT key_value) AS n_keys,
        count(line_id) FILTER (key_value IS NULL) AS n_keyless
    FROM layouts LEFT JOIN (FROM records WHERE attempt_no = 1) USING (feed)
    GROUP BY ALL
),
starts AS (
    SELECT *, unnest([1, 2]) AS start_no, (SELECT n_records = 0 FROM counts WHERE feed = 'specialites') AS retried
    FROM counts
)
SELECT start_no, feed AS table_name, n_records > 0 AND (start_no = 1 OR retried) AS loaded,
    CASE WHEN key_place IS NULL THEN n_records ELSE n_keys + n_keyless * if(retried, start_no, 1) END AS table_rows
FROM starts
