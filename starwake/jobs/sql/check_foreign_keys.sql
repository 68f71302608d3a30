-- uses: fixed_dimensions
WITH used AS (
    UNPIVOT (
        SELECT 'fact_orders' AS table_name, order_id AS row_id, customer_sk, order_date_sk, delivery_date_sk, status_sk
        FROM wh_fact_orders
        UNION ALL BY NAME
        SELECT 'fact_order_items' AS table_name, order_item_id AS row_id, product_sk, customer_sk, delivery_date_sk,
            status_sk
        FROM wh_fact_order_items
    ) ON COLUMNS('_sk$') INTO NAME column_name VALUE bad_key
),
known (column_name, bad_key) AS (
    SELECT 'customer_sk', customer_sk FROM wh_dim_customer
    UNION ALL SELECT 'product_sk', product_sk FROM wh_dim_product
    UNION ALL SELECT 'status_sk', status_sk FROM statuses
    UNION ALL SELECT unnest(['order_date_sk', 'delivery_date_sk']), date_sk FROM calendar
)
FROM used ANTI JOIN known USING (column_name, bad_key)
