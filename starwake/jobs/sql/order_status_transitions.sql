-- uses: changes, fixed_dimensions
WITH arrivals AS (
    SELECT *, epoch_ms(date_trunc('millisecond', commit_time)) AS at_ms
    FROM changes WHERE entity = 'orders' AND from_after AND status IN (SELECT status_code FROM statuses)
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY seq)
),
moves AS (
    SELECT order_id, lag(status) OVER in_turn AS from_status, status AS to_status,
        at_ms - lag(at_ms) OVER in_turn AS wait_ms
    FROM arrivals WINDOW in_turn AS (PARTITION BY order_id ORDER BY seq)
)
SELECT from_status, to_status, count(*) AS transition_count, count(DISTINCT order_id) AS order_count,
    sum(wait_ms)::BIGINT AS total_wait_ms, max(wait_ms) AS max_wait_ms
FROM moves WHERE from_status IS NOT NULL GROUP BY ALL
