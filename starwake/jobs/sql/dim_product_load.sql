-- uses: changes, fixed_dimensions, empty_start, loaded_star
SELECT opened_seq AS product_sk, product_id, opened_seq, product_name, barcode, unity_price, is_active,
    valid_from, valid_to, is_current
FROM dim_product
