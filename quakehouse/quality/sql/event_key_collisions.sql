WITH lengths AS (
    SELECT unnest([4, 6, 8, 12, 16]) AS key_length
), shared AS (
    SELECT key_length, count(DISTINCT identity) AS sharers
    FROM (SELECT datetime_text || coordinates AS identity, unnest([4, 6, 8, 12, 16]) AS key_length
          FROM feed_records)
    WHERE identity IS NOT NULL
    GROUP BY key_length, left(sha256(identity), key_length)
)
SELECT key_length, coalesce(sum(sharers), 0)::BIGINT AS identities, count(sharers) AS distinct_keys,
       count(*) FILTER (sharers > 1) AS colliding_keys, identities - distinct_keys AS lost_events
FROM lengths LEFT JOIN shared USING (key_length)
GROUP BY key_length
