SELECT product_id, product_sk, product_name, barcode, unity_price, is_active, valid_from, valid_to,
    count(*) OVER (PARTITION BY product_id) AS valid_version_count
FROM wh_dim_product
WHERE valid_from <= TIMESTAMP '2024-10-01' AND coalesce(valid_to > TIMESTAMP '2024-10-01', true)
QUALIFY product_sk = max(product_sk) OVER (PARTITION BY product_id)
