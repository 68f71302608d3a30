-- uses: changes
SELECT topic, msg_key, seq, msg_value, ingest_ts, count(*) OVER same_key AS message_count
FROM envelopes
WHERE entity IS NOT NULL AND msg_key IS NOT NULL
WINDOW same_key AS (PARTITION BY topic, msg_key)
QUALIFY seq = max(seq) OVER same_key AND msg_value <> ''
