WITH entries AS (
    SELECT event_id,
           ['i', 'ii', 'iii', 'iv', 'v', 'vi', 'vii', 'viii', 'ix', 'x', 'xi', 'xii'] AS scale,
           regexp_extract(trim(regexp_replace(lower(entry), '[ \t\r\n]+', ' ', 'g'), ' '),
               '(?s)^(i{1,3}|i[vx]|vi{0,3}|xi{0,2})(?: ?- ?(i{1,3}|i[vx]|vi{0,3}|xi{0,2}))? (.+)$',
               ['one', 'other', 'place']) AS parts
    FROM (SELECT event_id, unnest(string_split(dirasakan, ',')) AS entry FROM raw_earthquake)
)
SELECT event_id, parts.place AS place,
       max(greatest(list_position(scale, parts.one), list_position(scale, parts.other)))::INT
           AS intensity
FROM entries
WHERE parts.place <> ''
GROUP BY ALL
