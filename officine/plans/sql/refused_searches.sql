SELECT *, CASE WHEN row_limit < 0 THEN 'negative limit' WHEN row_limit > 500 THEN 'limit above 500'
    WHEN row_offset < 0 THEN 'negative offset' END AS reason
FROM (
    SELECT request_id, coalesce(row_limit, 100) AS row_limit, coalesce(row_offset, 0) AS row_offset
    FROM user_requests WHERE route = 'search'
)
WHERE reason IS NOT NULL
