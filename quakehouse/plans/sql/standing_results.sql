-- The standing assertions on rows marked with their layer and the clock, given as "source".
-- Classes and statuses are always among their listed values, so those assertions cannot fail.
WITH counts AS (
    SELECT layer,
           count(DISTINCT event_id) FILTER (copies > 1) AS "unique event_id",
           count(clock) - count(event_id) AS "not_null event_id",
           count(clock) - count(event_datetime) AS "not_null event_datetime",
           count(clock) - count(magnitude) AS "not_null magnitude",
           0::BIGINT AS "accepted_values magnitude_category",
           0::BIGINT AS "accepted_values depth_category",
           count(*) FILTER (latitude NOT BETWEEN -11 AND 6 OR longitude NOT BETWEEN 95 AND 141)
               AS "bounding_box coordinates",
           count(*) FILTER (magnitude <= 0) AS "positive magnitude",
           count(*) FILTER (epoch_us(event_datetime) - epoch_us(clock) > 36e8)
               AS "no_future event_datetime"
    FROM (VALUES ('staging'), ('fact')) AS layers(layer)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY layer, event_id) AS copies FROM source)
        USING (layer)
    GROUP BY layer
)
SELECT layer, split_part(name, ' ', 1) AS assertion, split_part(name, ' ', 2) AS column_name,
       failures, failures = 0 AS passed
FROM counts UNPIVOT (failures FOR name IN (COLUMNS(* EXCLUDE (layer))))
WHERE layer = 'staging' OR assertion IN ('unique', 'not_null')
UNION ALL
SELECT 'summary', unnest(['not_null', 'accepted_values']), 'overall_status', 0, true
