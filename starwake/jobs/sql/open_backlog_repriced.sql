WITH booked AS (
    SELECT product_id, count(*) AS line_count, sum(quantity)::BIGINT AS open_quantity,
        sum(quantity * l.unity_price) AS booked_value
    FROM wh_fact_order_items l JOIN wh_dim_product USING (product_sk)
    WHERE status_sk IN (1, 2, 3) AND quantity IS NOT NULL AND l.unity_price IS NOT NULL
    GROUP BY product_id
),
current_versions AS (
    FROM wh_dim_product WHERE is_current QUALIFY product_sk = max(product_sk) OVER (PARTITION BY product_id)
)
SELECT product_id,
    CASE WHEN product_sk IS NULL THEN 'deleted' WHEN is_active THEN 'active' WHEN NOT is_active THEN 'inactive'
        ELSE 'unknown' END AS availability,
    line_count, open_quantity, booked_value, unity_price AS current_price,
    open_quantity * unity_price AS current_value, current_value - booked_value AS value_change
FROM booked LEFT JOIN current_versions USING (product_id)
