WITH tried AS (
    SELECT *, date_trunc('month', executed_at - INTERVAL 7 HOUR)::TIMESTAMP + INTERVAL 7 HOUR AS due_at
    FROM scrape_log WHERE table_name IN (SELECT feed FROM layouts)
),
schedule AS (
    SELECT feed AS table_name, due_at
    FROM layouts, (SELECT unnest(generate_series(min(due_at), max(due_at), INTERVAL 1 MONTH)) AS due_at FROM tried)
)
SELECT table_name, due_at, count(id) AS n_attempts, min(executed_at) FILTER (status = 'OK') AS first_loaded_at,
    CASE WHEN n_attempts = 0 THEN 'missed' WHEN first_loaded_at IS NULL THEN 'failed'
        WHEN first_loaded_at::DATE = due_at::DATE THEN 'on_time' ELSE 'late' END AS outcome
FROM schedule LEFT JOIN tried USING (table_name, due_at)
GROUP BY table_name, due_at
