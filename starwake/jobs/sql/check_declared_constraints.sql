-- uses: fixed_dimensions
WITH declared (table_name, not_null, is_unique, max_lengths) AS (VALUES
    ('dim_date',
        ['date_sk', 'full_date', 'year', 'quarter', 'month', 'month_name', 'week', 'day_of_month', 'day_of_week',
            'day_name',
            'is_weekend'],
        ['date_sk', 'full_date'], MAP {'month_name': 12, 'day_name': 12}),
    ('dim_order_status', ['status_sk', 'status_code', 'is_open'], ['status_sk', 'status_code'],
        MAP {'status_code': 20}),
    ('dim_customer', ['customer_sk', 'customer_id', 'customer_name', 'is_active', 'valid_from', 'is_current'],
        ['customer_sk'], MAP {'customer_name': 500, 'customer_address': 500}),
    ('dim_product', ['product_sk', 'product_id', 'product_name', 'barcode', 'unity_price', 'valid_from', 'is_current'],
        ['product_sk'], MAP {'product_name': 500, 'barcode': 26}),
    ('fact_orders', ['order_id', 'customer_sk', 'status_sk', 'updated_at'], ['order_id'], MAP {}),
    ('fact_order_items', ['order_item_id', 'order_id', 'product_sk', 'customer_sk', 'status_sk', 'updated_at'],
        ['order_item_id'], MAP {})
),
constraints (table_name, column_name, constraint_kind, max_length) AS (
    SELECT table_name, unnest(not_null), 'not_null', NULL FROM declared
    UNION ALL SELECT table_name, unnest(is_unique), 'unique', NULL FROM declared
    UNION ALL SELECT table_name, unnest(map_keys(max_lengths)), 'max_length', unnest(map_values(max_lengths))
    FROM declared
),
all_rows (table_name, content) AS (
    SELECT 'dim_date', to_json(t) FROM calendar t
    UNION ALL SELECT 'dim_order_status', to_json(t) FROM statuses t
    UNION ALL SELECT 'dim_customer', to_json(t) FROM wh_dim_customer t
    UNION ALL SELECT 'dim_product', to_json(t) FROM wh_dim_product t
    UNION ALL SELECT 'fact_orders', to_json(t) FROM wh_fact_orders t
    UNION ALL SELECT 'fact_order_items', to_json(t) FROM wh_fact_order_items t
),
cells AS (
    SELECT *, content ->> column_name AS cell,
        count(cell) OVER (PARTITION BY table_name, column_name, constraint_kind, cell) AS copies
    FROM constraints LEFT JOIN all_rows USING (table_name)
)
SELECT table_name, column_name, constraint_kind,
    CASE WHEN constraint_kind = 'not_null' THEN count(content) ELSE count(cell) END AS checked_count,
    count(content) FILTER (CASE constraint_kind WHEN 'not_null' THEN cell IS NULL WHEN 'unique' THEN copies > 1
        ELSE length(cell) > max_length END) AS violation_count,
    max(length(cell)) FILTER (constraint_kind = 'max_length')::INTEGER AS longest
FROM cells
GROUP BY table_name, column_name, constraint_kind
