suite_results AS (
    SELECT table_name, column_name, expectation, element_count, unexpected_count,
        unexpected_count * 100 <= CASE WHEN expectation = 'between' THEN element_count ELSE 0 END AS success
    FROM (
        SELECT 'dim_date', 'date_sk', 'not_null', count(*), count(*) - count(date_sk) FROM calendar
        UNION ALL SELECT 'dim_order_status', 'is_open', 'not_null', count(*), count(*) - count(is_open) FROM statuses
        UNION ALL SELECT 'dim_customer', 'customer_id', 'not_null', count(*), count(*) - count(customer_id)
        FROM dim_customer
        UNION ALL SELECT 'dim_product', 'product_id', 'not_null', count(*), count(*) - count(product_id)
        FROM dim_product
        UNION ALL SELECT 'fact_orders', 'status_sk', 'not_null', count(*), count(*) - count(status_sk) FROM fact_orders
        UNION ALL SELECT 'fact_order_items', 'order_id', 'not_null', count(*), count(*) - count(order_id)
        FROM fact_order_items
        UNION ALL SELECT 'dim_date', 'date_sk', 'unique', count(*), count(*) FILTER (copies > 1)
            FROM (SELECT count(date_sk) OVER (PARTITION BY date_sk) AS copies FROM calendar)
        UNION ALL SELECT 'dim_customer', 'customer_sk', 'unique', count(*), count(*) FILTER (copies > 1)
            FROM (SELECT count(customer_sk) OVER (PARTITION BY customer_sk) AS copies FROM dim_customer)
        UNION ALL SELECT 'fact_orders', 'order_id', 'unique', count(*), count(*) FILTER (copies > 1)
            FROM (SELECT count(order_id) OVER (PARTITION BY order_id) AS copies FROM fact_orders)
        UNION ALL SELECT 'fact_order_items', 'order_item_id', 'unique', count(*), count(*) FILTER (copies > 1)
            FROM (SELECT count(order_item_id) OVER (PARTITION BY order_item_id) AS copies FROM fact_order_items)
        UNION ALL SELECT 'dim_order_status', 'status_code', 'in_set', count(*),
            count(*) FILTER (status_code NOT IN ('PENDING', 'PROCESSING', 'REPROCESSING', 'COMPLETED')) FROM statuses
        UNION ALL SELECT 'dim_product', 'unity_price', 'between', count(*), count(*) FILTER (unity_price <= 0)
        FROM dim_product
    ) AS measured (table_name, column_name, expectation, element_count, unexpected_count)
)
