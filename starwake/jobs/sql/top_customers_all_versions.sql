SELECT customer_id, row_number() OVER (ORDER BY count(*) DESC, customer_id)::INTEGER AS position,
    (SELECT max_by(customer_name, customer_sk) FROM wh_dim_customer v
        WHERE v.customer_id = c.customer_id) AS customer_name,
    count(*) AS order_count, count(*) FILTER (NOT is_current) AS hidden_order_count
FROM wh_fact_orders JOIN wh_dim_customer c USING (customer_sk)
WHERE status_sk IN (1, 2, 3)
GROUP BY customer_id
ORDER BY position LIMIT 100
