WITH fresh AS (SELECT * FROM records WHERE last_attempt),
counts AS (
    SELECT feed, key_place, count(line_id) AS n_records, max(fetched_at) AS executed_at, max(id) AS stored_id,
        count(updated_at) AS n_stored,
        count(DISTINCT key_value) + count(fields) FILTER (key_value IS NULL) AS n_upserted
    FROM layouts LEFT JOIN (
        SELECT feed, line_id, fetched_at, key_value, fields FROM fresh UNION ALL BY NAME SELECT * FROM stored_rows
    ) USING (feed)
    GROUP BY ALL
)
SELECT feed AS table_name, n_records > 0 AS loaded, nullif(n_records, 0) AS rows_inserted, executed_at,
    CASE WHEN key_place IS NOT NULL THEN n_upserted WHEN loaded THEN n_records ELSE n_stored END AS table_rows,
    CASE WHEN key_place IS NULL AND loaded THEN coalesce(stored_id, 0) + n_records ELSE stored_id END AS max_id
FROM counts
