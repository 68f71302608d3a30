SELECT *, CASE WHEN parent_id IS NULL THEN 'null_key' ELSE 'not_found' END AS problem
FROM (
    SELECT 'orders', order_id, 'customer_id', customer_id FROM src_orders ANTI JOIN src_customers USING (customer_id)
    UNION ALL
    SELECT 'order_items', order_item_id, 'order_id', order_id FROM src_order_items ANTI JOIN src_orders USING (order_id)
    UNION ALL
    SELECT 'order_items', order_item_id, 'product_id', product_id FROM src_order_items
        ANTI JOIN src_products USING (product_id)
) AS orphans (table_name, row_id, column_name, parent_id)
