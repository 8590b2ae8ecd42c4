SELECT * FROM scrape_log
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM scrape_log) + load_no, feed, count(*), 'OK', NULL, fetched_at
FROM records WHERE feed = 'alertes' GROUP BY load_no, feed, fetched_at
