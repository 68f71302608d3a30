SELECT product_id,
    (SELECT max_by(product_name, product_sk) FROM wh_dim_product v WHERE v.product_id = p.product_id) AS product_name,
    coalesce(sum(quantity), 0)::BIGINT AS pending_quantity, count(*) AS item_count,
    coalesce(sum(quantity) FILTER (NOT is_current), 0)::BIGINT AS hidden_quantity,
    count(*) FILTER (NOT is_current) AS hidden_item_count
FROM wh_fact_order_items JOIN wh_dim_product p USING (product_sk)
WHERE status_sk IN (1, 2, 3)
GROUP BY product_id
