-- uses: fixed_dimensions
SELECT order_item_id, l.order_id, placed.full_date AS order_date, due.full_date AS delivery_date,
    strftime(due.full_date, '%Y-%m') AS delivery_month, status_code AS status, is_open, customer_id, customer_name,
    product_id, product_name, barcode, quantity, l.unity_price, quantity * l.unity_price::DECIMAL(38, 10) AS line_value
FROM wh_fact_order_items l
LEFT JOIN statuses USING (status_sk)
LEFT JOIN wh_dim_customer USING (customer_sk)
LEFT JOIN wh_dim_product USING (product_sk)
LEFT JOIN wh_fact_orders o ON o.order_id = l.order_id
LEFT JOIN calendar placed ON placed.date_sk = o.order_date_sk
LEFT JOIN calendar due ON due.date_sk = l.delivery_date_sk
