-- uses: changes, fixed_dimensions, empty_start, loaded_star
SELECT l.seq, order_item_id, order_id, l.product_id,
    CASE WHEN loaded_seq < l.seq THEN 'product' WHEN v.seq IS NOT NULL THEN 'order' ELSE 'both' END AS waits_for,
    applied_seq::BIGINT AS released_seq
FROM line_changes l
LEFT JOIN product_spans v ON v.product_id = l.product_id AND v.seq < l.seq AND coalesce(l.seq < v.closed_seq, true)
WHERE (loaded_seq < l.seq AND v.seq IS NOT NULL) IS NOT true
