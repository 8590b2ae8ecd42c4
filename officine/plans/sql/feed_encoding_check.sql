SELECT delivery_id, feed, count(*) AS n_lines, count(*) FILTER (non_ascii) AS n_non_ascii,
    count(*) FILTER (non_ascii AND utf8) AS n_utf8,
    count(*) FILTER (NOT utf8 AND regexp_matches(line_text, '[\x80-\x9F]')) AS n_windows
FROM (
    SELECT *, regexp_matches(line_text, '[^\x00-\x7F]') AS non_ascii, try(decode(line_bytes)) IS NOT NULL AS utf8
    FROM usable JOIN decoded_lines USING (delivery_id) JOIN feed_lines USING (delivery_id, line_id)
)
GROUP BY ALL
