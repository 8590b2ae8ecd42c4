SELECT (SELECT coalesce(max(id), 0) FROM scrape_log) + row_number() OVER (ORDER BY feed_no, attempt_no) AS id,
    feed AS table_name, rows_inserted, if(rows_inserted IS NULL, 'ERROR', 'OK') AS status,
    CASE WHEN NOT coalesce(http_status < 400, false)
        THEN 'fetch failed: status ' || coalesce(http_status::VARCHAR, 'unknown')
        WHEN rows_inserted IS NULL THEN 'file has no records' END AS message,
    fetched_at AS executed_at, delivery_id, table_rows, max_id
FROM attempts LEFT JOIN loads USING (delivery_id)
