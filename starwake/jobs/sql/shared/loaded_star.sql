-- Stored rows come at seq -2^64, and new versions get keys from 2^65 up, both beyond any 64-bit number.
customer_events AS (
    SELECT *, CASE WHEN op <> 'd' THEN to_json((customer_name, customer_address, is_active)) END AS state
    FROM (
        SELECT seq::HUGEINT AS seq, op, (1::HUGEINT << 65) + seq AS customer_sk, customer_id,
            customer_name, customer_address, is_active, change_time
        FROM changes WHERE entity = 'customers'
        UNION ALL
        SELECT -(1::HUGEINT << 64), 'stored', customer_sk, customer_id, customer_name, customer_address, is_active,
            valid_from
        FROM stored_customers WHERE is_current QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY customer_id)
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY seq)
),
customer_spans AS (
    SELECT *, lead(seq) OVER later AS closed_seq, lead(change_time) OVER later AS closed_at
    FROM customer_events WINDOW later AS (PARTITION BY customer_id ORDER BY seq) QUALIFY op <> 'd'
),
dim_customer AS (
    SELECT customer_sk, NULL AS stored_sk, seq::BIGINT AS opened_seq, customer_id, customer_name, customer_address,
        is_active,
        change_time AS valid_from, closed_at AS valid_to, closed_seq IS NULL AS is_current
    FROM customer_spans WHERE op <> 'stored'
    UNION ALL
    SELECT customer_sk, s.customer_sk, NULL, s.customer_id, s.customer_name, s.customer_address, s.is_active,
        valid_from, coalesce(closed_at, valid_to), is_current AND closed_seq IS NULL
    FROM stored_customers s LEFT JOIN customer_spans USING (customer_sk)
),
product_events AS (
    SELECT *, CASE WHEN op <> 'd' THEN to_json((product_name, barcode, round(unity_price, 6)::VARCHAR, is_active))
        END AS state
    FROM (
        SELECT seq::HUGEINT AS seq, op, (1::HUGEINT << 65) + seq AS product_sk, product_id,
            product_name, barcode, unity_price, is_active, change_time
        FROM changes WHERE entity = 'products'
        UNION ALL
        SELECT -(1::HUGEINT << 64), 'stored', product_sk, product_id, product_name, barcode, unity_price, is_active,
            valid_from
        FROM stored_products WHERE is_current QUALIFY product_sk = max(product_sk) OVER (PARTITION BY product_id)
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY seq)
),
product_spans AS (
    SELECT *, lead(seq) OVER later AS closed_seq, lead(change_time) OVER later AS closed_at
    FROM product_events WINDOW later AS (PARTITION BY product_id ORDER BY seq) QUALIFY op <> 'd'
),
dim_product AS (
    SELECT product_sk, NULL AS stored_sk, seq::BIGINT AS opened_seq, product_id, product_name, barcode, unity_price,
        is_active,
        change_time AS valid_from, closed_at AS valid_to, closed_seq IS NULL AS is_current
    FROM product_spans WHERE op <> 'stored'
    UNION ALL
    SELECT product_sk, s.product_sk, NULL, s.product_id, s.product_name, s.barcode, s.unity_price, s.is_active,
        valid_from, coalesce(closed_at, valid_to), is_current AND closed_seq IS NULL
    FROM stored_products s LEFT JOIN product_spans USING (product_sk)
),
order_changes AS (
    SELECT o.seq, o.order_id, o.customer_id, o.status, o.ingest_ts, o.change_time, v.customer_sk, status_sk,
        placed.date_sk AS order_date_sk, due.date_sk AS delivery_date_sk,
        CASE WHEN v.customer_sk IS NULL THEN 'no_customer'
            WHEN status_sk IS NULL THEN 'unknown_status'
            WHEN o.order_date IS DISTINCT FROM placed.full_date OR o.delivery_date IS DISTINCT FROM due.full_date
                THEN 'date_out_of_range' END AS reason
    FROM changes o
    LEFT JOIN customer_spans v ON v.customer_id = o.customer_id AND v.seq < o.seq
        AND coalesce(o.seq < v.closed_seq, true)
    LEFT JOIN statuses ON status_code = o.status
    LEFT JOIN calendar placed ON placed.full_date = o.order_date
    LEFT JOIN calendar due ON due.full_date = o.delivery_date
    WHERE entity = 'orders' AND from_after
),
order_states AS (
    SELECT seq::HUGEINT AS seq, order_id, customer_sk, order_date_sk, delivery_date_sk, status_sk,
        change_time AS updated_at,
        false AS is_stored
    FROM order_changes WHERE reason IS NULL
    UNION ALL
    SELECT -(1::HUGEINT << 64), order_id, customer_sk, order_date_sk, delivery_date_sk, status_sk, updated_at, true
    FROM stored_orders
),
fact_orders AS (
    SELECT *, CASE WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER (PARTITION BY order_id) THEN 'updated'
        ELSE 'inserted' END AS action
    FROM order_states QUALIFY seq = max(seq) OVER (PARTITION BY order_id)
),
line_changes AS (
    SELECT l.seq, l.order_item_id, l.order_id, l.product_id, l.quantity, l.change_time, loaded_seq, v.product_sk,
        v.unity_price,
        CASE WHEN loaded_seq IS NOT NULL AND v.seq IS NOT NULL THEN greatest(l.seq, loaded_seq, v.seq)
            END AS applied_seq
    FROM changes l
    LEFT JOIN (SELECT order_id, min(seq) AS loaded_seq FROM order_states GROUP BY order_id) USING (order_id)
    LEFT JOIN product_spans v ON v.product_id = l.product_id
        AND coalesce(greatest(l.seq, loaded_seq) < v.closed_seq, true)
    WHERE entity = 'order_items' AND from_after
    QUALIFY row_number() OVER (PARTITION BY l.seq ORDER BY v.seq) = 1
),
line_states AS (
    SELECT l.seq::HUGEINT AS seq, applied_seq, order_item_id, l.order_id, product_sk, customer_sk, delivery_date_sk,
        status_sk,
        quantity, unity_price, change_time AS updated_at, false AS is_stored
    FROM line_changes l ASOF JOIN order_states o ON o.order_id = l.order_id AND applied_seq >= o.seq
    UNION ALL
    SELECT -(1::HUGEINT << 64), -(1::HUGEINT << 64), order_item_id, order_id, product_sk, customer_sk, delivery_date_sk,
        status_sk,
        quantity, unity_price, updated_at, true
    FROM stored_lines
),
fact_order_items AS (
    SELECT l.* REPLACE (first_order_id AS order_id,
        CASE WHEN o.seq > applied_seq THEN o.status_sk ELSE l.status_sk END AS status_sk),
        quantity * unity_price::DECIMAL(38, 10) AS line_value,
        CASE WHEN l.is_stored THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS action
    FROM (
        SELECT *, first(order_id) OVER (PARTITION BY order_item_id ORDER BY applied_seq, seq) AS first_order_id,
            bool_or(is_stored) OVER (PARTITION BY order_item_id) AS was_stored
        FROM line_states QUALIFY seq = max(seq) OVER (PARTITION BY order_item_id)
    ) l LEFT JOIN fact_orders o ON o.order_id = first_order_id
)
