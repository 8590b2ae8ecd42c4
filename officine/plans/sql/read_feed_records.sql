SELECT line_id, delivery_id, feed, record_no, fields, fetched_at AS updated_at FROM records
