requests AS (
    SELECT request_id, report_name, report_name IN ('top', 'customers') AS is_limited, coalesce(row_limit, 3) AS wanted,
        upper(replace(coalesce(status_filter, 'open'), 'ß', 'ss')) AS asked,
        CASE WHEN report_name NOT IN ('orders', 'top', 'product', 'customers') THEN 'unknown_report'
            WHEN is_limited AND wanted NOT BETWEEN 1 AND 100 THEN 'bad_limit'
            WHEN asked NOT IN (SELECT status_filter FROM filters) THEN 'bad_status'
            ELSE 'ok' END AS outcome
    FROM report_requests
),
request_answers AS (
    SELECT request_id, outcome, position, delivery_date, status, entity_id, entity_name, row_count, quantity
    FROM requests JOIN report_rows USING (report_name)
    WHERE outcome = 'ok' AND status_filter = asked AND (position <= wanted OR NOT is_limited)
    UNION ALL BY NAME
    SELECT request_id, outcome, 0 AS position FROM requests WHERE outcome <> 'ok'
)
