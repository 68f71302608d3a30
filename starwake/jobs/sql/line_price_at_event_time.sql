SELECT order_item_id, booked.product_id, l.product_sk AS booked_sk, v.product_sk AS valid_sk,
    l.unity_price AS booked_price, v.unity_price AS valid_price,
    (quantity * (v.unity_price - l.unity_price))::DECIMAL(38, 10) AS value_change
FROM wh_fact_order_items l
JOIN wh_dim_product booked ON booked.product_sk = l.product_sk
LEFT JOIN wh_dim_product v
    ON v.product_id = booked.product_id AND v.valid_from <= updated_at AND coalesce(v.valid_to > updated_at, true)
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY v.product_sk DESC) = 1
    AND v.product_sk IS DISTINCT FROM l.product_sk
