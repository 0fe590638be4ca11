-- Each distinct poll with its records, which are null unless the poll is good.
SELECT * EXCLUDE (body),
       CASE WHEN coalesce(http_status >= 400 OR json_type(body) <> 'OBJECT', true) THEN NULL
            WHEN json_type(body, '$.Infogempa') IS NULL THEN []::JSON[]
            WHEN json_type(body, '$.Infogempa') <> 'OBJECT' THEN NULL
            WHEN json_type(body, '$.Infogempa.gempa') IS NULL THEN []::JSON[]
            WHEN json_type(body, '$.Infogempa.gempa') = 'ARRAY'
                 AND list_has_all(['OBJECT'], json_type(body, '$.Infogempa.gempa[*]'))
            THEN json_extract(body, '$.Infogempa.gempa[*]') END AS records
FROM (SELECT DISTINCT *, CASE WHEN json_valid(response_body) THEN response_body END AS body
      FROM feed_polls)
