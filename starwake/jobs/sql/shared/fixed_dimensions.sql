statuses (status_sk, status_code, is_open) AS (
    VALUES (1, 'PENDING', true), (2, 'PROCESSING', true), (3, 'REPROCESSING', true), (4, 'COMPLETED', false)
),
calendar AS (
    SELECT strftime(day, '%Y%m%d')::INTEGER AS date_sk, day::DATE AS full_date,
        year(day)::INTEGER AS year, quarter(day)::INTEGER AS quarter, month(day)::INTEGER AS month,
        monthname(day) AS month_name, week(day)::INTEGER AS week, day(day)::INTEGER AS day_of_month,
        dayofweek(day)::INTEGER AS day_of_week, dayname(day) AS day_name, dayofweek(day) IN (0, 6) AS is_weekend
    FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days (day)
)
