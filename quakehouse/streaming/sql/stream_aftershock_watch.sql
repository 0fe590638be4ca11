-- uses: mainshock_followers
SELECT a.event_id AS mainshock_id, b.event_id AS follower_id, b.magnitude AS follower_magnitude,
       delay / 1e6 AS seconds_after, b.magnitude > a.magnitude AS is_larger
FROM mainshock_followers
WHERE b.magnitude >= 4 AND km <= 50 AND delay <= 6 * 36e8
