-- uses: changes
WITH since_creation AS (
    FROM changes WHERE entity = 'orders' AND from_after QUALIFY seq >= min(seq) FILTER (op = 'c')
        OVER (PARTITION BY order_id)
),
steps AS (
    SELECT *, lag(delivery_date, 1, delivery_date) OVER (PARTITION BY order_id ORDER BY seq) AS previous_date
    FROM since_creation
)
SELECT order_id, first(commit_time ORDER BY seq) AS created_at, first(delivery_date ORDER BY seq) AS promised_date,
    first(commit_time ORDER BY seq) FILTER (status = 'COMPLETED') AS completed_at,
    (completed_at::DATE - promised_date)::INTEGER AS days_late,
    count(*) FILTER (delivery_date IS DISTINCT FROM previous_date) AS reschedule_count,
    coalesce(bool_or(status = 'REPROCESSING'), false) AS was_reprocessed
FROM steps GROUP BY order_id
