SELECT customer_id, customer_sk, customer_name, customer_address, is_active, valid_from, valid_to,
    count(*) OVER (PARTITION BY customer_id) AS valid_version_count
FROM wh_dim_customer
WHERE valid_from <= TIMESTAMP '2024-10-01' AND coalesce(valid_to > TIMESTAMP '2024-10-01', true)
QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY customer_id)
