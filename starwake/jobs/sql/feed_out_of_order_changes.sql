-- uses: changes
SELECT seq, entity, entity_id, change_time,
    max(change_time) OVER (PARTITION BY entity, entity_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS latest_before,
    (epoch_us(latest_before) - epoch_us(change_time)) // 1000 AS behind_ms
FROM changes
WHERE op <> 'd'
QUALIFY change_time < latest_before
