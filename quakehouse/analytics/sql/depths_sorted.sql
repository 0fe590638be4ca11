SELECT event_id, depth_km,
       row_number() OVER (ORDER BY depth_km NULLS LAST, event_id) AS sort_position
FROM raw_earthquake
