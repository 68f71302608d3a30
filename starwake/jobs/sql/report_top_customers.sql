-- uses: fixed_dimensions, exported_star, report_rows
SELECT entity_id AS customer_id, entity_name AS customer_name, row_count AS order_count
FROM report_rows WHERE report_name = 'customers' AND status_filter = 'OPEN' ORDER BY position LIMIT 3
