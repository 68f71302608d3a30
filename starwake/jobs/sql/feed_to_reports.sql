-- uses: changes, fixed_dimensions, empty_start, loaded_star, report_rows
SELECT report_name, position, delivery_date, status, entity_id, entity_name, row_count, quantity
FROM report_rows
WHERE status_filter = 'OPEN' AND (position <= 3 OR report_name IN ('orders', 'product'))
