-- uses: changes
SELECT seq, topic, outcome AS reason, msg_key, msg_value, ingest_ts
FROM messages WHERE outcome IN ('bad_json', 'missing_field', 'bad_value')
