WITH copies AS (SELECT feed, load_no, fields, count(*) AS n FROM all_rows GROUP BY ALL),
sides AS (
    SELECT delivery_id, usable.feed, fields,
        coalesce(sum(n) FILTER (copies.load_no < usable.load_no), 0) AS earlier,
        coalesce(sum(n) FILTER (copies.load_no = usable.load_no), 0) AS now
    FROM usable JOIN copies ON copies.feed = usable.feed AND copies.load_no IN (usable.load_no - 1, usable.load_no)
    WHERE key_place IS NULL GROUP BY ALL
)
SELECT delivery_id, feed, sum(now - least(earlier, now))::BIGINT AS n_added,
    sum(earlier - least(earlier, now))::BIGINT AS n_removed, sum(least(earlier, now))::BIGINT AS n_kept
FROM sides GROUP BY ALL
