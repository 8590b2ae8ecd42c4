SELECT delivery_id, key_value, feed, count(*) AS n_records, count(DISTINCT fields) AS n_versions,
    max(line_id) AS winning_line_id
FROM records WHERE key_value IS NOT NULL GROUP BY ALL HAVING n_records > 1
