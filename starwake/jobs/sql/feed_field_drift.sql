-- uses: changes
WITH sent AS (
    SELECT entity, seq, field.key AS field_name,
        CASE WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN field.type = 'VARCHAR' THEN 'string'
            ELSE lower(field.type) END AS json_type
    FROM (
        SELECT entity, seq, CASE WHEN json_type(envelope, '$.after') = 'OBJECT' THEN msg_value::JSON -> 'after'
            END AS after_image
        FROM envelopes WHERE entity IS NOT NULL
    ), json_each(after_image) AS field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY seq, field.key)
)
SELECT entity, field_name, json_type, count(*) AS message_count, min(seq) AS first_seq, max(seq) AS last_seq,
    field_name IN ('updated_by', 'created_at', 'created_by')
        OR EXISTS (FROM source_columns c WHERE c.entity = sent.entity AND c.name = field_name) AS is_known
FROM sent
GROUP BY entity, field_name, json_type
