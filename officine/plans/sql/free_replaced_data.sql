WITH sizes AS (
    SELECT feed, 0 AS load_no, count(fields) AS table_rows, max(id) AS max_id
    FROM layouts LEFT JOIN stored_rows USING (feed) GROUP BY feed
    UNION ALL SELECT feed, load_no, table_rows, max_id FROM loads JOIN usable USING (delivery_id)
)
SELECT feed AS table_name,
    coalesce(lag(table_rows) OVER (PARTITION BY feed ORDER BY load_no), table_rows) AS rows_during,
    table_rows AS rows_after, table_rows AS rows_on_disk, max_id,
    load_no + (SELECT count(*) FROM scrape_log WHERE scrape_log.table_name = feed AND status = 'OK') AS ok_log_rows
FROM sizes QUALIFY load_no = max(load_no) OVER (PARTITION BY feed)
