WITH current_versions AS (
    FROM wh_dim_product WHERE is_current QUALIFY product_sk = max(product_sk) OVER (PARTITION BY product_id)
)
SELECT c.product_id, c.product_sk, c.product_name, c.barcode, c.unity_price, c.is_active,
    other.unity_price AS previous_price,
    (SELECT min_by(v.valid_from, v.product_sk) FROM wh_dim_product v
        WHERE v.product_id = c.product_id AND coalesce(v.product_sk > other.product_sk, true)) AS price_since
FROM current_versions c
LEFT JOIN wh_dim_product other
    ON other.product_id = c.product_id AND other.product_sk < c.product_sk AND other.unity_price <> c.unity_price
QUALIFY row_number() OVER (PARTITION BY c.product_id ORDER BY other.product_sk DESC) = 1
