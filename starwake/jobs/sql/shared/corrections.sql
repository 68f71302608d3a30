current_customers AS (
    FROM wh_dim_customer WHERE is_current QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY customer_id)
),
current_products AS (
    FROM wh_dim_product WHERE is_current QUALIFY product_sk = max(product_sk) OVER (PARTITION BY product_id)
),
corrections AS (
    SELECT 1 AS turn, 'customers' AS entity, 'r' AS op, s.* FROM src_customers s
    ANTI JOIN current_customers w ON w.customer_id = s.customer_id AND w.customer_name = s.customer_name
        AND w.customer_address IS NOT DISTINCT FROM s.customer_address AND w.is_active = s.is_active
    UNION ALL BY NAME
    SELECT 1 AS turn, 'customers' AS entity, 'd' AS op, customer_id
    FROM current_customers ANTI JOIN src_customers USING (customer_id)
    UNION ALL BY NAME
    SELECT 2 AS turn, 'products' AS entity, 'r' AS op, s.* FROM src_products s
    ANTI JOIN current_products w ON w.product_id = s.product_id AND w.product_name = s.product_name
        AND w.barcode = s.barcode AND round(w.unity_price, 6) = round(s.unity_price, 6)
        AND w.is_active IS NOT DISTINCT FROM s.is_active
    UNION ALL BY NAME
    SELECT 2 AS turn, 'products' AS entity, 'd' AS op, product_id
    FROM current_products ANTI JOIN src_products USING (product_id)
    UNION ALL BY NAME
    SELECT 3 AS turn, 'orders' AS entity, 'r' AS op, s.* FROM src_orders s
    ANTI JOIN (FROM wh_fact_orders JOIN wh_dim_customer USING (customer_sk) JOIN statuses USING (status_sk)) w
        ON w.order_id = s.order_id AND w.customer_id = s.customer_id AND status_code = status
        AND order_date_sk IS NOT DISTINCT FROM strftime(order_date, '%Y%m%d')::INTEGER
        AND delivery_date_sk IS NOT DISTINCT FROM strftime(delivery_date, '%Y%m%d')::INTEGER
    UNION ALL BY NAME
    SELECT 4 AS turn, 'order_items' AS entity, 'r' AS op, s.* FROM src_order_items s
    ANTI JOIN (
        SELECT order_item_id, order_id, product_id, quantity
        FROM wh_fact_order_items JOIN wh_dim_product USING (product_sk)
    ) w ON w.order_item_id = s.order_item_id AND w.order_id = s.order_id AND w.product_id = s.product_id
        AND quantity IS NOT DISTINCT FROM quanity
),
changes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY turn) AS seq, op <> 'd' AS from_after, quanity AS quantity,
        TIMESTAMP '2025-01-01' AS ingest_ts, coalesce(updated_at, ingest_ts) AS change_time
    FROM corrections
)
