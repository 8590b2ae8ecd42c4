WITH good AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY executed_at DESC, id DESC) AS age
    FROM scrape_log WHERE status = 'OK'
)
SELECT feed AS table_name, (SELECT count(*) FROM good WHERE good.table_name = feed) AS n_loads,
    newest.executed_at AS last_loaded_at, newest.rows_inserted AS last_rows,
    (SELECT rows_inserted FROM good WHERE good.table_name = feed AND good.age = 2) AS previous_rows,
    (SELECT count(*) FROM scrape_log later WHERE later.table_name = feed
        AND (newest.id IS NULL OR (later.executed_at, later.id) > (newest.executed_at, newest.id))) AS failures_since,
    (SELECT count(*) FROM stored_rows WHERE stored_rows.feed = layouts.feed) AS stored_rows
FROM layouts LEFT JOIN good newest ON newest.table_name = feed AND newest.age = 1
