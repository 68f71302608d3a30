-- uses: changes, fixed_dimensions, exported_start, loaded_star
SELECT * EXCLUDE (customer_sk) FROM dim_customer
