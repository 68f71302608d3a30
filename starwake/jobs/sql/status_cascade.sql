SELECT order_item_id, order_id, l.status_sk AS old_status_sk, o.status_sk AS new_status_sk
FROM wh_fact_order_items l JOIN wh_fact_orders o USING (order_id)
WHERE l.status_sk <> o.status_sk
