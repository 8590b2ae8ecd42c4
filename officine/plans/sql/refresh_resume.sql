WITH sizes AS (
    SELECT feed, feed_no, count(*) FILTER (after_load = 0) AS stored, count(*) FILTER (after_load = 1) AS loaded
    FROM layouts LEFT JOIN states USING (feed) GROUP BY ALL
)
SELECT feed AS table_name, stored AS rows_before, if(feed_no <= 2 AND loaded > 0, loaded, stored) AS rows_at_stop,
    if(loaded > 0, loaded, stored) AS rows_after, (loaded > 0)::BIGINT AS ok_rows_added
FROM sizes
