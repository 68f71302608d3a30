-- uses: changes
WITH prices AS (
    SELECT *, lag(unity_price) OVER (PARTITION BY product_id ORDER BY seq) AS previous_price
    FROM changes WHERE entity = 'products' AND op <> 'd'
)
SELECT product_id, date_trunc('month', commit_time)::DATE AS month_start,
    min_by(unity_price, seq) AS first_price, max_by(unity_price, seq) AS last_price,
    min(unity_price) AS min_price, max(unity_price) AS max_price, count(*) AS change_count,
    count(*) FILTER (round(unity_price, 6) <> round(previous_price, 6)) AS reprice_count
FROM prices GROUP BY ALL
