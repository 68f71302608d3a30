WITH compared (dimension, natural_id, in_source, in_warehouse, names) AS (
    SELECT 'customer', customer_id, s.customer_id IS NOT NULL, w.customer_id IS NOT NULL, concat_ws(',',
        CASE WHEN s.customer_name IS DISTINCT FROM w.customer_name THEN 'customer_name' END,
        CASE WHEN s.customer_address IS DISTINCT FROM w.customer_address THEN 'customer_address' END,
        CASE WHEN s.is_active IS DISTINCT FROM w.is_active THEN 'is_active' END)
    FROM src_customers s FULL JOIN (
        FROM wh_dim_customer WHERE is_current QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY customer_id)
    ) w USING (customer_id)
    UNION ALL
    SELECT 'product', product_id, s.product_id IS NOT NULL, w.product_id IS NOT NULL, concat_ws(',',
        CASE WHEN s.product_name IS DISTINCT FROM w.product_name THEN 'product_name' END,
        CASE WHEN s.barcode IS DISTINCT FROM w.barcode THEN 'barcode' END,
        CASE WHEN round(s.unity_price, 6) IS DISTINCT FROM round(w.unity_price, 6) THEN 'unity_price' END,
        CASE WHEN s.is_active IS DISTINCT FROM w.is_active THEN 'is_active' END)
    FROM src_products s FULL JOIN (
        FROM wh_dim_product WHERE is_current QUALIFY product_sk = max(product_sk) OVER (PARTITION BY product_id)
    ) w USING (product_id)
)
SELECT dimension, natural_id,
    CASE WHEN NOT in_warehouse THEN 'only_source' WHEN NOT in_source THEN 'only_warehouse' ELSE 'differs'
        END AS finding,
    CASE WHEN in_source AND in_warehouse THEN names END AS differing_columns
FROM compared
WHERE names <> ''
