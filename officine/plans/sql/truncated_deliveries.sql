WITH sizes AS (
    SELECT feed, load_no, count(*) AS n_records FROM (
        SELECT * FROM all_rows
        QUALIFY feed NOT IN ('specialites', 'presentations')
            OR updated_at = max(updated_at) OVER (PARTITION BY feed, load_no)
    ) GROUP BY ALL
)
SELECT delivery_id, feed, fetched_at, n_records, usual_records, n_records / usual_records AS share
FROM (
    SELECT *, (
        SELECT max(n_records) FROM sizes earlier
        WHERE earlier.feed = usable.feed AND usable.load_no - earlier.load_no BETWEEN 1 AND 3
    ) AS usual_records
    FROM usable JOIN sizes USING (feed, load_no)
)
WHERE share < 0.8
