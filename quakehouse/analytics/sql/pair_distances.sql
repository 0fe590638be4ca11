-- The great-circle distance for any table of event pairs (a, b), which is given as "source".
SELECT *, 2 * 6371 * asin(sqrt(least(1,
           sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS km
FROM source
