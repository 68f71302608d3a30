-- uses: changes, fixed_dimensions, empty_start, loaded_star
WITH applied AS (SELECT *, ingest_ts::DATE AS day FROM order_changes WHERE reason IS NULL),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS as_of_date FROM applied),
standing AS (
    SELECT as_of_date, order_id, max_by(status_sk, seq) AS status_sk FROM days JOIN applied ON day <= as_of_date
    GROUP BY ALL
)
SELECT as_of_date, count(*) FILTER (status_sk = 1) AS pending_count,
    count(*) FILTER (status_sk = 2) AS processing_count,
    count(*) FILTER (status_sk = 3) AS reprocessing_count, count(*) FILTER (status_sk = 4) AS completed_count,
    count(*) FILTER (status_sk < 4) AS open_count
FROM standing GROUP BY as_of_date
