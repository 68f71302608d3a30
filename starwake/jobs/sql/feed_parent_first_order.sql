-- uses: changes
SELECT seq, entity, date_trunc('hour', ingest_ts) AS batch_hour,
    row_number() OVER (ORDER BY batch_hour, list_position(['customers', 'products', 'orders', 'order_items'], entity),
        seq) AS position
FROM changes
