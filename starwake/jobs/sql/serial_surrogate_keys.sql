-- uses: changes, fixed_dimensions, exported_start, loaded_star
SELECT 'customer' AS dimension, opened_seq, customer_id AS natural_id,
    (SELECT coalesce(max(customer_sk), 0) FROM wh_dim_customer) + row_number()
    OVER (ORDER BY opened_seq) AS surrogate_key
FROM dim_customer WHERE opened_seq IS NOT NULL
UNION ALL
SELECT 'product', opened_seq, product_id,
    (SELECT coalesce(max(product_sk), 0) FROM wh_dim_product) + row_number() OVER (ORDER BY opened_seq)
FROM dim_product WHERE opened_seq IS NOT NULL
