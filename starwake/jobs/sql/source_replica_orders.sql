-- uses: changes
WITH winners AS (
    FROM changes WHERE entity = 'orders' QUALIFY row_number()
        OVER (PARTITION BY order_id ORDER BY lsn DESC NULLS LAST, seq DESC) = 1
)
SELECT order_id, order_date, delivery_date, customer_id, status, updated_at, seq AS last_seq FROM winners
WHERE op <> 'd'
UNION ALL
SELECT order_id, order_date, delivery_date, customer_id, status, updated_at, NULL FROM src_orders
    ANTI JOIN winners USING (order_id)
