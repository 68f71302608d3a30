SELECT l.order_id, count(o.order_id) = 0 AS order_missing, count(*) AS line_count,
    count(o.order_id) FILTER (l.customer_sk IS DISTINCT FROM o.customer_sk) AS customer_drift_count,
    count(o.order_id) FILTER (l.delivery_date_sk IS DISTINCT FROM o.delivery_date_sk) AS delivery_drift_count,
    count(o.order_id) FILTER (l.status_sk IS DISTINCT FROM o.status_sk) AS status_drift_count
FROM wh_fact_order_items l LEFT JOIN wh_fact_orders o ON o.order_id = l.order_id
GROUP BY l.order_id
HAVING order_missing OR customer_drift_count + delivery_drift_count + status_drift_count > 0
