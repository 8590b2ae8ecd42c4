SELECT id, table_name, rows_inserted, status, message, executed_at FROM scrape_log
ORDER BY id DESC LIMIT 50
