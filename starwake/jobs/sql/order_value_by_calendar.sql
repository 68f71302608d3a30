-- uses: fixed_dimensions
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total'
    END AS level,
    year, quarter, month, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    coalesce(sum(quantity * unity_price) FILTER (is_open), 0) AS open_value,
    coalesce(sum(quantity * unity_price) FILTER (NOT is_open), 0) AS closed_value,
    coalesce(sum(quantity * unity_price) FILTER (is_weekend), 0) AS weekend_value
FROM wh_fact_order_items JOIN statuses USING (status_sk) JOIN calendar ON date_sk = delivery_date_sk
GROUP BY ROLLUP (year, quarter, month)
HAVING count(*) > 0
