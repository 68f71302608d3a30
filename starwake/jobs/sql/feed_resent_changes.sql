-- uses: changes
WITH sends AS (
    SELECT entity, entity_id, lsn, count(*) AS send_count, min(seq) AS first_seq, max(seq) AS last_seq
    FROM changes WHERE lsn IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
SELECT *, EXISTS (
    FROM changes c WHERE c.entity = s.entity AND c.entity_id = s.entity_id AND c.lsn > s.lsn
        AND c.seq < s.last_seq) AS rolled_back
FROM sends s
