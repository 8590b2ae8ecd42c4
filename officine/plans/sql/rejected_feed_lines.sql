SELECT line_id, delivery_id, feed, file_width, len(pieces)::INT AS field_count, line_text
FROM usable JOIN decoded_lines USING (delivery_id)
WHERE field_count > file_width
