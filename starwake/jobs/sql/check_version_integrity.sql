WITH versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY dimension, natural_id ORDER BY surrogate_key) AS next_from
    FROM (
        SELECT 'customer' AS dimension, customer_id AS natural_id, customer_sk AS surrogate_key, valid_from, valid_to,
            is_current
        FROM wh_dim_customer
        UNION ALL
        SELECT 'product', product_id, product_sk, valid_from, valid_to, is_current FROM wh_dim_product
    )
)
SELECT dimension, natural_id, count(*) AS version_count, count(*) FILTER (is_current) AS current_count,
    count(*) FILTER (valid_to < valid_from) AS inverted_count,
    count(*) FILTER (is_current AND valid_to IS NOT NULL OR NOT is_current AND valid_to IS NULL) AS flag_mismatch_count,
    count(next_from) FILTER (valid_to IS NULL OR valid_to > next_from) AS overlap_count
FROM versions
GROUP BY dimension, natural_id
HAVING current_count > 1 OR inverted_count + flag_mismatch_count + overlap_count > 0
