envelopes AS (
    SELECT *,
        nullif(regexp_extract(topic, '^finance_db\.operations\.(customers|products|orders|order_items)$', 1),
            '') AS entity,
        -- Bare prices are quoted first, or the parser would read them as doubles.
        CASE WHEN json_valid(msg_value)
            THEN regexp_replace(msg_value, '("unity_price"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '\1"\2"', 'g')::JSON
                END AS envelope
    FROM (SELECT DISTINCT * FROM change_feed)
),
images AS (
    SELECT *,
        envelope ->> 'op' AS op,
        coalesce(len(json_keys(envelope, '$.after')) > 0, false) AS from_after,
        CASE WHEN len(json_keys(envelope, '$.before')) > 0 THEN envelope -> 'before' END AS before_image,
        CASE WHEN from_after THEN envelope -> 'after' ELSE before_image END AS image
    FROM envelopes
),
source_columns (entity, name, kind, required, max_length) AS (VALUES
    ('customers', 'customer_id', 'bigint', true, NULL),
    ('customers', 'customer_name', 'text', true, 500),
    ('customers', 'is_active', 'boolean', true, NULL),
    ('customers', 'customer_address', 'text', false, 500),
    ('customers', 'updated_at', 'time', false, NULL),
    ('products', 'product_id', 'bigint', true, NULL),
    ('products', 'product_name', 'text', true, 500),
    ('products', 'barcode', 'text', true, 26),
    ('products', 'unity_price', 'money', true, NULL),
    ('products', 'is_active', 'boolean', false, NULL),
    ('products', 'updated_at', 'time', false, NULL),
    ('orders', 'order_id', 'bigint', true, NULL),
    ('orders', 'order_date', 'date', false, NULL),
    ('orders', 'delivery_date', 'date', false, NULL),
    ('orders', 'customer_id', 'bigint', false, NULL),
    ('orders', 'status', 'text', false, NULL),
    ('orders', 'updated_at', 'time', false, NULL),
    ('order_items', 'order_item_id', 'bigint', true, NULL),
    ('order_items', 'order_id', 'bigint', false, NULL),
    ('order_items', 'product_id', 'bigint', false, NULL),
    ('order_items', 'quanity', 'int', false, NULL),
    ('order_items', 'updated_at', 'time', false, NULL)
),
fields AS (
    SELECT seq, side, source_columns.*,
        sent -> name AS raw,
        sent ->> name AS text,
        json_type(sent, name) AS form,
        CASE WHEN form IN ('BIGINT', 'UBIGINT') THEN try_cast(text AS BIGINT) END AS number
    FROM (
        SELECT seq, entity, 'image' AS side, image AS sent FROM images
        UNION ALL
        SELECT seq, entity, 'before', before_image FROM images
    ) JOIN source_columns USING (entity)
    WHERE sent IS NOT NULL
),
scaled_prices AS (
    SELECT seq, side, name, scale,
        list_reduce(octets, lambda total, octet: total * 256 + octet,
            CASE WHEN octets[1] < 128 THEN 0 ELSE -1 END::HUGEINT) AS unscaled,
        ('1' || repeat('0', abs(scale - 10)))::HUGEINT AS shift
    FROM (
        SELECT *, (raw ->> 'scale')::INTEGER AS scale,
            [('0x' || pair)::INTEGER::HUGEINT FOR pair IN regexp_extract_all(hex(try(from_base64(raw ->> 'value'))),
                '..')] AS octets
        FROM fields
        WHERE kind = 'money' AND json_type(raw, 'scale') IN ('BIGINT', 'UBIGINT')
            AND json_type(raw, 'value') = 'VARCHAR'
    )
    WHERE len(octets) > 0
),
typed_fields AS (
    SELECT fields.*,
        CASE WHEN scale <= 10 THEN unscaled * shift ELSE sign(unscaled) * ((abs(unscaled) + shift // 2) // shift)
            END AS units,
        CASE WHEN kind = 'money' THEN coalesce(
            try_cast(units::DECIMAL(38, 0) * 0.0000000001 AS DECIMAL(27, 10)), try_cast(text AS DECIMAL(27, 10)))
                END AS price,
        CASE kind
            WHEN 'bigint' THEN number IS NOT NULL
            WHEN 'int' THEN number BETWEEN -2147483648 AND 2147483647
            WHEN 'date' THEN number BETWEEN -719162 AND 2932896
            WHEN 'time' THEN number BETWEEN -62135596800000 AND 253402300799999
            WHEN 'boolean' THEN form = 'BOOLEAN'
            WHEN 'text' THEN form = 'VARCHAR' AND coalesce(length(text) <= max_length, true)
            ELSE price IS NOT NULL END AS fits
    FROM fields LEFT JOIN scaled_prices USING (seq, side, name)
),
typed_images AS (
    SELECT seq, side,
        CASE WHEN bool_or(required AND text IS NULL) THEN 'missing_field'
            WHEN bool_or(text IS NOT NULL AND fits IS NOT true) THEN 'bad_value' END AS fault,
        any_value(number) FILTER (required AND kind = 'bigint') AS entity_id,
        any_value(number) FILTER (name = 'customer_id') AS customer_id,
        any_value(number) FILTER (name = 'product_id') AS product_id,
        any_value(number) FILTER (name = 'order_id') AS order_id,
        any_value(number) FILTER (name = 'order_item_id') AS order_item_id,
        any_value(text) FILTER (name = 'customer_name') AS customer_name,
        any_value(text) FILTER (name = 'customer_address') AS customer_address,
        any_value(text) FILTER (name = 'product_name') AS product_name,
        any_value(text) FILTER (name = 'barcode') AS barcode,
        any_value(text) FILTER (name = 'status') AS status,
        any_value(price) AS unity_price,
        any_value(form IS NULL OR text = 'true') FILTER (name = 'is_active') AS is_active,
        any_value(number) FILTER (name = 'quanity' AND fits)::INTEGER AS quantity,
        DATE '1970-01-01' + any_value(number) FILTER (name = 'order_date' AND fits)::INTEGER AS order_date,
        DATE '1970-01-01' + any_value(number) FILTER (name = 'delivery_date' AND fits)::INTEGER AS delivery_date,
        epoch_ms(any_value(number) FILTER (name = 'updated_at' AND fits)) AS updated_at
    FROM typed_fields
    GROUP BY seq, side
),
messages AS (
    SELECT images.*, typed_images.* EXCLUDE (seq, side),
        CASE WHEN entity IS NULL THEN 'other_topic'
            WHEN coalesce(msg_value, '') = '' THEN 'tombstone'
            WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN coalesce(op, '') NOT IN ('c', 'u', 'd', 'r') THEN 'other_op'
            WHEN image IS NULL THEN 'no_image'
            ELSE coalesce(fault, 'change') END AS outcome,
        coalesce(updated_at, ingest_ts) AS change_time,
        CASE WHEN json_type(envelope, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(envelope ->> '$.source.ts_ms' AS BIGINT) END AS commit_ms,
        CASE WHEN commit_ms BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(commit_ms) ELSE ingest_ts
            END AS commit_time,
        CASE WHEN json_type(envelope, '$.source.lsn') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(envelope ->> '$.source.lsn' AS BIGINT) END AS lsn
    FROM images LEFT JOIN typed_images ON typed_images.seq = images.seq AND side = 'image'
),
changes AS MATERIALIZED (
    SELECT * EXCLUDE (envelope, image, before_image, msg_value) FROM messages WHERE outcome = 'change'
)
