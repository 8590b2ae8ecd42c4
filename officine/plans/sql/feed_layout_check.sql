SELECT delivery_id, feed, count(line_id) AS n_lines, count(*) FILTER (blank) AS n_blank, file_width,
    count(*) FILTER (len(pieces) > file_width) AS n_rejected,
    count(*) FILTER (NOT blank AND len(pieces) < file_width) AS n_short,
    CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'failed' WHEN layout_width IS NULL THEN 'unknown'
        WHEN file_width IS NULL THEN 'empty' WHEN file_width < layout_width THEN 'narrow'
        WHEN file_width > layout_width THEN 'wide' ELSE 'ok' END AS verdict
FROM deliveries LEFT JOIN layouts USING (feed) LEFT JOIN widths USING (delivery_id)
    LEFT JOIN decoded_lines USING (delivery_id)
GROUP BY delivery_id, feed, http_status, layout_width, file_width
