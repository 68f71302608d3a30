-- uses: changes, fixed_dimensions
WITH checks (entity, column_name, expectation) AS (VALUES
    ('customers', 'customer_address', 'not_null'),
    ('orders', 'customer_id', 'not_null'),
    ('orders', 'delivery_date', 'not_null'),
    ('order_items', 'order_id', 'not_null'),
    ('order_items', 'product_id', 'not_null'),
    ('orders', 'order_id', 'unique'),
    ('order_items', 'order_item_id', 'unique'),
    ('orders', 'status', 'in_set'),
    ('products', 'unity_price', 'between'),
    ('order_items', 'quanity', 'between')
),
cells AS (
    SELECT checks.*, seq, image ->> column_name AS cell,
        CASE expectation
            WHEN 'not_null' THEN cell IS NULL
            WHEN 'unique' THEN count(cell) OVER (PARTITION BY checks.entity, column_name, cell) > 1
            WHEN 'in_set' THEN status NOT IN (SELECT status_code FROM statuses)
            ELSE unity_price <= 0 OR quantity < 0 END AS offends
    FROM checks
    LEFT JOIN messages m ON m.entity = checks.entity AND outcome = 'change' AND from_after
        AND (expectation <> 'unique' OR op = 'c')
),
counted AS (
    SELECT entity, column_name, expectation, count(seq) AS element_count,
        count(seq) FILTER (offends) AS unexpected_count,
        CASE WHEN expectation = 'not_null' THEN count(seq) ELSE count(cell) END AS checked
    FROM cells GROUP BY entity, column_name, expectation
)
SELECT * EXCLUDE (checked), unexpected_count / nullif(checked, 0) AS unexpected_ratio,
    unexpected_count * 100 <= CASE WHEN expectation = 'between' THEN checked ELSE 0 END AS success
FROM counted
