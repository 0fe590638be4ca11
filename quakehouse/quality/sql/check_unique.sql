-- uses: archived_records
SELECT event_id, sum(copies)::BIGINT AS n_records
FROM archived_records
WHERE accepted
GROUP BY event_id
HAVING n_records > 1
