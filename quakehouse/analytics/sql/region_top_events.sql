SELECT region,
       (row_number() OVER (PARTITION BY region ORDER BY magnitude DESC, datetime DESC, event_id))
           ::INT AS magnitude_rank,
       event_id, datetime AS event_datetime, magnitude,
       count(*) OVER (PARTITION BY region) AS region_events
FROM (SELECT *, regexp_replace(trim(regexp_replace(lower(wilayah), '[ \t\r\n]+', ' ', 'g'), ' '),
          '^[0-9]+ km (utara|timur laut|timur|tenggara|selatan|barat daya|barat laut|barat) ', '')
          AS region
      FROM raw_earthquake)
WHERE region <> '' AND magnitude BETWEEN 0 AND 10
QUALIFY magnitude_rank <= 3
