WITH matched AS (
    SELECT order_item_id, 'differs' AS finding,
        coalesce(s.order_id <> w.order_id, true) AS order_differs,
        coalesce(s.product_id <> p.product_id, true) AS product_differs,
        quanity IS DISTINCT FROM quantity AS quantity_differs,
        coalesce(quanity, 0)::BIGINT - coalesce(quantity, 0) AS quantity_gap
    FROM src_order_items s JOIN wh_fact_order_items w USING (order_item_id)
        LEFT JOIN wh_dim_product p USING (product_sk)
)
FROM matched WHERE order_differs OR product_differs OR quantity_differs
UNION ALL BY NAME
SELECT order_item_id, 'only_source' AS finding, coalesce(quanity, 0) AS quantity_gap
FROM src_order_items ANTI JOIN wh_fact_order_items USING (order_item_id)
UNION ALL BY NAME
SELECT order_item_id, 'only_warehouse' AS finding, -coalesce(quantity::BIGINT, 0) AS quantity_gap
FROM wh_fact_order_items ANTI JOIN src_order_items USING (order_item_id)
