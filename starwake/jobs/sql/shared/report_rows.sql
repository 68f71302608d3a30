filters AS (
    SELECT *, unnest([status_code, CASE WHEN is_open THEN 'OPEN' ELSE 'CLOSED' END]) AS status_filter FROM statuses
),
report_rows AS (
    SELECT *, row_number() OVER (
        PARTITION BY report_name, status_filter ORDER BY score DESC, delivery_date, status, entity_id,
            entity_name) AS position
    FROM (
        SELECT 'orders' AS report_name, status_filter, full_date::VARCHAR AS delivery_date, status_code AS status,
            count(*) AS row_count
        FROM fact_orders JOIN filters USING (status_sk) JOIN calendar ON date_sk = delivery_date_sk GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'top' AS report_name, status_filter, full_date::VARCHAR AS delivery_date, count(*) AS row_count,
            count(*) AS score
        FROM fact_orders JOIN filters USING (status_sk) JOIN calendar ON date_sk = delivery_date_sk GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'product' AS report_name, status_filter, product_id AS entity_id, product_name AS entity_name,
            count(*) AS row_count, coalesce(sum(l.quantity), 0)::BIGINT AS quantity,
            coalesce(sum(l.quantity), 0) AS score
        FROM fact_order_items l JOIN filters USING (status_sk) JOIN dim_product USING (product_sk) WHERE is_current
        GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'customers' AS report_name, status_filter, customer_id AS entity_id, customer_name AS entity_name,
            count(DISTINCT order_id) AS row_count, count(DISTINCT order_id) AS score
        FROM fact_orders JOIN filters USING (status_sk) JOIN dim_customer USING (customer_sk) WHERE is_current
        GROUP BY ALL
    )
)
