-- uses: changes
WITH deletes AS (
    SELECT entity, entity_id, seq, commit_time FROM changes
    QUALIFY seq = max(seq) OVER (PARTITION BY entity, entity_id) AND op = 'd'
)
SELECT 'fact_orders' AS table_name, order_id AS row_id, 'own_delete' AS cause, seq AS deleted_seq,
    commit_time AS deleted_at,
    status_sk IN (1, 2, 3) AS is_open
FROM wh_fact_orders JOIN deletes ON entity = 'orders' AND entity_id = order_id
UNION ALL
SELECT 'fact_order_items', order_item_id, CASE WHEN own.seq IS NULL THEN 'order_delete' ELSE 'own_delete' END,
    coalesce(own.seq, parent.seq), coalesce(own.commit_time, parent.commit_time), status_sk IN (1, 2, 3)
FROM wh_fact_order_items
LEFT JOIN deletes own ON own.entity = 'order_items' AND own.entity_id = order_item_id
LEFT JOIN deletes parent ON parent.entity = 'orders' AND parent.entity_id = order_id
WHERE coalesce(own.seq, parent.seq) IS NOT NULL
