-- The staging rows of any table of raw rows, which is given as "source".
SELECT * EXCLUDE (pieces) RENAME (datetime AS event_datetime),
       pieces[1] AS latitude,
       pieces[2] AS longitude,
       CASE WHEN magnitude < 3 THEN 'micro' WHEN magnitude < 4 THEN 'minor'
            WHEN magnitude < 5 THEN 'light' WHEN magnitude < 6 THEN 'moderate'
            WHEN magnitude < 7 THEN 'strong' WHEN magnitude < 8 THEN 'major'
            ELSE 'great' END AS magnitude_category,
       if(depth_km < 70, 'shallow', if(depth_km < 300, 'intermediate', 'deep')) AS depth_category,
       magnitude >= 0 AND magnitude <= 10 AS magnitude_valid,
       depth_km > 0 AS depth_valid
FROM (SELECT *,
        [CASE WHEN regexp_full_match(t, '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*')
                   AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
         FOR t IN string_split(coordinates, ',')] AS pieces
      FROM source)
