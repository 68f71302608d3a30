-- uses: fixed_dimensions
WITH customers AS (SELECT *, coalesce(updated_at, TIMESTAMP '2025-01-01') AS row_time FROM src_customers),
products AS (SELECT *, coalesce(updated_at, TIMESTAMP '2025-01-01') AS row_time FROM src_products),
loaded AS (
    SELECT order_id, coalesce(o.updated_at, TIMESTAMP '2025-01-01') AS order_time, customer_id, c.row_time, status_sk
    FROM src_orders o JOIN customers c USING (customer_id) JOIN statuses ON status_code = status
    WHERE (order_date IS NULL OR order_date IN (SELECT full_date FROM calendar))
        AND (delivery_date IS NULL OR delivery_date IN (SELECT full_date FROM calendar))
)
SELECT 'fact_order_items' AS table_name, order_item_id AS entity_id,
    coalesce(l.updated_at, TIMESTAMP '2025-01-01') AS row_time,
    product_id AS ref_id, p.row_time AS ref_valid_from, status_sk, quanity * unity_price::DECIMAL(38, 10) AS amount
FROM src_order_items l JOIN loaded USING (order_id) JOIN products p USING (product_id)
UNION ALL SELECT 'fact_orders', *, NULL FROM loaded
UNION ALL SELECT 'dim_customer', customer_id, row_time, NULL, NULL, NULL, NULL FROM customers
UNION ALL SELECT 'dim_product', product_id, row_time, NULL, NULL, NULL, unity_price FROM products
