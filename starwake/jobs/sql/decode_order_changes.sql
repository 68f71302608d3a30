-- uses: changes
SELECT seq, op, order_id, customer_id, status, order_date, delivery_date,
    strftime(order_date, '%Y%m%d')::INTEGER AS order_date_sk,
    strftime(delivery_date, '%Y%m%d')::INTEGER AS delivery_date_sk,
    change_time
FROM changes WHERE entity = 'orders'
