-- uses: changes, fixed_dimensions, empty_start, loaded_star
SELECT CASE WHEN loaded_seq IS NULL THEN 'orders' ELSE 'products' END AS missing_parent,
    CASE WHEN loaded_seq IS NULL THEN order_id ELSE product_id END AS missing_id,
    count(*) AS change_count, count(DISTINCT order_item_id) AS line_count,
    min(seq) AS first_seq, min(change_time) AS oldest_change_time
FROM line_changes
WHERE applied_seq IS NULL
GROUP BY ALL
