-- uses: fixed_dimensions, exported_star, report_rows
SELECT entity_id AS product_id, entity_name AS product_name, quantity AS pending_quantity, row_count AS item_count
FROM report_rows WHERE report_name = 'product' AND status_filter = 'OPEN' ORDER BY position
