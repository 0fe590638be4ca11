-- uses: snapshot_manifest
WITH files AS (
    SELECT *, split_part(file_path, '/', 2) AS feed_folder FROM snapshot_manifest
), gaps AS (
    SELECT feed_folder,
           lag(ingestion_date) OVER (PARTITION BY feed_folder ORDER BY ingestion_date) + 1
               AS first_day,
           ingestion_date - 1 AS last_day
    FROM files WHERE state = 'loadable'
)
SELECT *, (last_day - first_day + 1)::INT AS days,
       (SELECT count(*) FROM files
        WHERE files.feed_folder = gaps.feed_folder
          AND ingestion_date BETWEEN first_day AND last_day) AS unusable_snapshots
FROM gaps
WHERE first_day <= last_day
