-- uses: fixed_dimensions, exported_star, report_rows
SELECT delivery_date, status, row_count AS order_count
FROM report_rows WHERE report_name = 'orders' AND status_filter = 'OPEN' ORDER BY position
