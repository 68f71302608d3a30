-- uses: fixed_dimensions
SELECT order_id, status_code AS status, full_date AS delivery_date,
    (DATE '2025-01-01' - full_date)::INTEGER AS days_overdue,
    customer_id, customer_name,
    (SELECT count(*) FROM wh_fact_order_items l WHERE l.order_id = o.order_id) AS line_count,
    coalesce((SELECT sum(quantity * unity_price) FROM wh_fact_order_items l WHERE l.order_id = o.order_id),
        0) AS order_value
FROM wh_fact_orders o
JOIN statuses USING (status_sk)
JOIN calendar ON date_sk = delivery_date_sk
LEFT JOIN wh_dim_customer USING (customer_sk)
WHERE is_open AND full_date < DATE '2025-01-01'
