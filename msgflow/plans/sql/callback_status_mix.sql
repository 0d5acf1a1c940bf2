SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, type, count(*) AS count,
       coalesce(type IN ('submitted', 'delivered'), false) AS accepted
FROM (SELECT DISTINCT "partition", "offset", ts, type FROM callbacks) GROUP BY 1, 2
