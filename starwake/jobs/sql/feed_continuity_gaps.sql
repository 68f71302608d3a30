-- uses: changes
WITH contents AS (
    SELECT seq, side, to_json((customer_id, product_id, order_id, order_item_id, customer_name, customer_address,
        product_name,
        barcode, status, unity_price::VARCHAR, is_active, quantity, order_date, delivery_date)) AS content
    FROM typed_images WHERE fault IS NULL
),
first_sends AS (
    FROM changes WHERE lsn IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY entity, entity_id, lsn)
)
SELECT c.seq, entity, entity_id, lag(c.seq) OVER in_log AS previous_seq,
    CASE WHEN lag(op) OVER in_log = 'd' THEN CASE WHEN op IN ('u', 'd') THEN 'missing_create' END
        WHEN op = 'c' THEN 'missing_delete'
        WHEN op IN ('u', 'd') AND earlier.content <> lag(own.content) OVER in_log THEN 'before_mismatch' END AS problem
FROM first_sends c
JOIN contents own ON own.seq = c.seq AND own.side = 'image'
LEFT JOIN contents earlier ON earlier.seq = c.seq AND earlier.side = 'before'
WINDOW in_log AS (PARTITION BY entity, entity_id ORDER BY lsn)
QUALIFY previous_seq IS NOT NULL AND problem IS NOT NULL
