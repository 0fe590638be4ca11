-- uses: located_events
WITH RECURSIVE used AS (
    SELECT event_id, micros, magnitude, floor(4 * latitude) AS north, floor(4 * longitude) AS east
    FROM located_events WHERE magnitude_valid
), parents AS (
    SELECT e.event_id,
           first(c.event_id ORDER BY c.micros DESC, c.magnitude DESC, c.event_id) AS parent_id
    FROM used AS e
    LEFT JOIN (SELECT *, unnest([[north + n // 3 - 1, east + n % 3 - 1] FOR n IN range(9)]) AS cell
               FROM used) AS c
        ON c.cell = [e.north, e.east] AND c.magnitude > e.magnitude
       AND c.micros < e.micros AND c.micros >= e.micros - 86400000000
    GROUP BY e.event_id
), lineage(event_id, parent_id, mainshock_id, generation) AS (
    SELECT event_id, parent_id, event_id, 0 FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT p.event_id, p.parent_id, mainshock_id, generation + 1
    FROM parents AS p JOIN lineage ON lineage.event_id = p.parent_id
)
SELECT *, count(*) OVER (PARTITION BY mainshock_id) AS family_size FROM lineage
