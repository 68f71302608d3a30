-- uses: fixed_dimensions
WITH matched AS (
    SELECT order_id, 'differs' AS finding,
        coalesce(s.customer_id <> c.customer_id, true) AS customer_differs,
        coalesce(status <> status_code, true) AS status_differs,
        strftime(order_date, '%Y%m%d')::INTEGER IS DISTINCT FROM order_date_sk AS order_date_differs,
        strftime(delivery_date, '%Y%m%d')::INTEGER IS DISTINCT FROM delivery_date_sk AS delivery_date_differs
    FROM src_orders s JOIN wh_fact_orders USING (order_id)
    LEFT JOIN wh_dim_customer c USING (customer_sk) LEFT JOIN statuses USING (status_sk)
)
FROM matched WHERE customer_differs OR status_differs OR order_date_differs OR delivery_date_differs
UNION ALL BY NAME SELECT order_id, 'only_source' AS finding FROM src_orders ANTI JOIN wh_fact_orders USING (order_id)
UNION ALL BY NAME SELECT order_id, 'only_warehouse' AS finding FROM wh_fact_orders ANTI JOIN src_orders USING (order_id)
