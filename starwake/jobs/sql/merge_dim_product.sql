-- uses: changes, fixed_dimensions, exported_start, loaded_star
SELECT * EXCLUDE (product_sk) FROM dim_product
