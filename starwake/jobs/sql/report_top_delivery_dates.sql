-- uses: fixed_dimensions, exported_star, report_rows
SELECT delivery_date, row_count AS order_count
FROM report_rows WHERE report_name = 'top' AND status_filter = 'OPEN' ORDER BY position LIMIT 3
