SELECT delivery_id, table_name, executed_at, rows_inserted, table_rows, max_id FROM loads
