order_listing AS (
    SELECT order_id, customer_id, valid_from AS customer_valid_from, order_date_sk, delivery_date_sk, status_sk,
        updated_at, action
    FROM fact_orders LEFT JOIN dim_customer USING (customer_sk)
),
line_listing AS (
    SELECT order_item_id, order_id, product_id, p.valid_from AS product_valid_from, customer_id,
        c.valid_from AS customer_valid_from,
        delivery_date_sk, status_sk, quantity, l.unity_price, line_value, updated_at, action
    FROM fact_order_items l LEFT JOIN dim_product p USING (product_sk) LEFT JOIN dim_customer c USING (customer_sk)
),
warehouse_listing (table_name, entity_id, row_time, valid_to, ref_id, ref_valid_from, status_sk, amount) AS (
    SELECT 'dim_customer', customer_id, valid_from, valid_to, NULL, NULL, NULL, NULL FROM dim_customer
    UNION ALL
    SELECT 'dim_product', product_id, valid_from, valid_to, NULL, NULL, NULL, unity_price FROM dim_product
    UNION ALL
    SELECT 'fact_orders', order_id, updated_at, NULL, customer_id, customer_valid_from, status_sk, NULL
    FROM order_listing
    UNION ALL
    SELECT 'fact_order_items', order_item_id, updated_at, NULL, product_id, product_valid_from, status_sk, line_value
    FROM line_listing
)
