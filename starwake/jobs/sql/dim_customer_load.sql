-- uses: changes, fixed_dimensions, empty_start, loaded_star
SELECT opened_seq AS customer_sk, customer_id, opened_seq, customer_name, customer_address, is_active,
    valid_from, valid_to, is_current
FROM dim_customer
