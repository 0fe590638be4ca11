-- uses: fact_events
WITH without_negative_zeros AS (
    SELECT * REPLACE (if(latitude = 0, 0, latitude) AS latitude,
                      if(longitude = 0, 0, longitude) AS longitude,
                      if(magnitude = 0, 0, magnitude) AS magnitude,
                      if(depth_km = 0, 0, depth_km) AS depth_km)
    FROM fact_events
), cells AS (
    SELECT *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM without_negative_zeros)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), column_types AS (
    SELECT *
    FROM (SELECT typeof(any_value(COLUMNS(*))) AS '\0' FROM fact_events)
    UNPIVOT (column_type FOR column_name IN (COLUMNS(*)))
)
SELECT rule_id,
       CASE WHEN column_type IS NULL THEN NULL
            WHEN rule_kind = 'not_null' THEN coalesce(sum(n) FILTER (text IS NULL), 0)
            WHEN rule_kind = 'unique' THEN count(text) FILTER (n > 1)
            WHEN rule_kind = 'accepted_values' AND column_type = 'VARCHAR'
            THEN count(text) FILTER (list_contains(accepted_values, text) IS NOT TRUE)
            WHEN rule_kind = 'range' AND column_type = 'DOUBLE'
            THEN coalesce(sum(n) FILTER (number < min_value OR number > max_value), 0)
       END::BIGINT AS failures,
       CASE sign(failures) WHEN 0 THEN 'pass' WHEN 1 THEN 'fail' ELSE 'error' END AS outcome
FROM check_rules
LEFT JOIN column_types USING (column_name)
LEFT JOIN (SELECT *, try_cast(text AS DOUBLE) AS number, count(*) AS n FROM cells GROUP BY ALL)
    USING (column_name)
GROUP BY rule_id, rule_kind, column_type
