SELECT feed, date_trunc('month', fetched_at)::DATE AS month_start, count(DISTINCT delivery_id) AS n_deliveries,
    count(*) AS n_lines, sum(octet_length(line_bytes))::BIGINT AS n_bytes,
    max(octet_length(line_bytes))::INT AS longest_line
FROM feed_lines JOIN deliveries USING (delivery_id) WHERE http_status < 400 GROUP BY ALL
