-- uses: changes
SELECT topic, ingest_ts::DATE AS ingest_date, outcome, count(*) AS message_count FROM messages GROUP BY ALL
