-- uses: fixed_dimensions
SELECT calendar.*, count(*) FILTER (status_sk IN (1, 2, 3)) AS open_count,
    count(*) FILTER (status_sk = 4) AS closed_count
FROM calendar LEFT JOIN wh_fact_orders ON delivery_date_sk = date_sk
GROUP BY ALL
