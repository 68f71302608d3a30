consumed AS (
    SELECT *, max(record_ts) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS clock,
        list_position(['customers', 'products', 'orders', 'order_items'], split_part(topic, '.', 3)) AS parent_rank
    FROM (SELECT DISTINCT * FROM broker_records)
    QUALIFY coalesce(clock > (SELECT max(ingest_ts) FROM archive), true)
),
change_feed AS (
    SELECT seq, topic, msg_key, msg_value, ingest_ts FROM archive
    UNION ALL
    SELECT (SELECT coalesce(max(seq), 0) FROM archive)
        + row_number() OVER (ORDER BY clock, parent_rank, msg_partition, msg_offset, topic),
        topic, msg_key, msg_value, record_ts
    FROM consumed
)
