-- uses: judged_polls
SELECT feed_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 36e8 AS gap_hours,
       if(gap_hours > 12, 'error', 'warn') AS status,
       (SELECT count(*) FROM judged_polls AS p
        WHERE p.feed_id = gaps.feed_id AND polled_at > gap_start AND polled_at < gap_end)
           AS bad_polls
FROM (SELECT feed_id, lag(polled_at) OVER (PARTITION BY feed_id ORDER BY polled_at) AS gap_start,
             polled_at AS gap_end
      FROM judged_polls WHERE records IS NOT NULL) AS gaps
WHERE gap_hours > 2
