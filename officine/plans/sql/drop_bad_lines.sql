SELECT delivery_id, file_width, row_number() OVER (PARTITION BY delivery_id ORDER BY line_id) AS line_no,
    pieces AS fields
FROM usable JOIN decoded_lines USING (delivery_id) WHERE feed = 'generiques'
QUALIFY NOT blank AND len(pieces) <= file_width
