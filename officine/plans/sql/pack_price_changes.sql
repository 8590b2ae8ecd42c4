WITH seen AS (
    SELECT key_value AS cip13, delivery_id, fetched_at, load_no, arg_max(fields, line_id)[10] AS text
    FROM records WHERE feed = 'presentations' AND key_value IS NOT NULL GROUP BY ALL
),
priced AS (
    SELECT *, (TRY_CAST(replace(text, ',', '') AS DECIMAL(11, 0)) * 0.01)::DECIMAL(11, 2) AS new_price
    FROM seen WHERE regexp_full_match(text, '[0-9]{1,6}(,[0-9]{3})?,[0-9]{2}')
)
SELECT cip13, delivery_id, fetched_at, lag(new_price) OVER (PARTITION BY cip13 ORDER BY load_no) AS old_price,
    new_price, (new_price - old_price)::DECIMAL(11, 2) AS difference
FROM priced QUALIFY new_price <> old_price
