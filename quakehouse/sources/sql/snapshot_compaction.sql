-- uses: parsed_files
SELECT ingestion_date,
       count(*) AS snapshots,
       count(*) FILTER (len(records) = 0) AS empty_snapshots,
       sum(len(records))::BIGINT AS records,
       sum(len(types))::BIGINT AS fields,
       sum(len([t FOR t IN types IF t = 'NULL']))::BIGINT AS null_fields
FROM (SELECT *, flatten([json_type(record, '$.*') FOR record IN records]) AS types
      FROM parsed_files WHERE records IS NOT NULL)
GROUP BY ingestion_date
